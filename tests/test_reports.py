"""Test the reports against hand-computed results for nine snapshots."""

from collections import defaultdict

import pytest

from tests.support import plain, rows_of
from tests.tables import day, create_df, make_snapshot, create_typed_df
from trendlens.plans import reports
from trendlens.plans.catalog import REPORTS
from trendlens.plans.jobs import read_archive_inputs

_FIELDS = ("title", "channel_title", "category_id", "tags", "likes", "dislikes")
_ROWS = [
    ("A", -6, 100, "A1", "ch1", "10", 'pop|"live"', 10, 1),
    ("A", -3, 250, "A1", "ch1", "10", 'pop|"live"', 20, 1),
    ("A", -1, 400, "A2", "ch1", "10", 'pop|"new"', 30, 2),
    ("B", -1, 100_000, "B1", "ch1", "24", '"fun"', 900, 1),
    ("B", 0, 300_000, "B1", "ch1", "24", '"fun"', 500, 10),
    ("B", 1, 200_000, "B1", "ch1", "24", '"fun"', 600, 10),
    ("C", 0, 150_000, "C1", "ch2", "29", "fun|fun", 70, 7),
    ("C", 2, 400_000, "C1", "ch2", "29", "fun|fun", 80, 10),
    ("D", 2, 100_001, "D1", "ch3", "24", None, 5, 0),
]


@pytest.fixture(scope="module")
def snapshots(spark):
    return create_typed_df(
        spark, [make_snapshot(*row[:3], **dict(zip(_FIELDS, row[3:]))) for row in _ROWS]
    )


@pytest.fixture(scope="module")
def categories(spark):
    return create_df(spark, "id title", [("10", "Songs"), ("24", "Variety")])


def test_longest_trending_reports_latest_views_not_peak(snapshots):
    report_df = reports.longest_trending(snapshots, limit=3)
    columns = ("position", "video_id", "title", "latest_views", "trending_days.views")
    assert rows_of(report_df, *columns) == [
        (1, "A", "A2", 400, (100, 250, 400)),
        (2, "B", "B1", 200_000, (100_000, 300_000, 200_000)),
        (3, "C", "C1", 400_000, (150_000, 400_000)),
    ]


def test_weekly_top_category_includes_unlisted_categories(snapshots, categories):
    assert rows_of(reports.weekly_top_category(snapshots, categories)) == [
        (1, day(0), day(6), "29", None, 1, 250_000, ("C",)),
        (2, day(-7), day(-1), "10", "Songs", 1, 300, ("A",)),
    ]


def test_period_top_tags_counts_edited_lists_and_duplicate_tags(snapshots):
    assert rows_of(reports.period_top_tags(snapshots, limit=2)) == [
        (day(-30), day(0), 1, "pop", 2, ("A", "A")),
        (day(-30), day(0), 2, "fun", 1, ("B",)),
        (day(0), day(30), 1, "fun", 3, ("B", "C", "C")),
    ]


def test_count_once_deduplicates_videos_per_tag(snapshots):
    assert rows_of(reports.period_top_tags(snapshots, limit=1, count_once=True)) == [
        (day(-30), day(0), 1, "fun", 1, ("B",)),
        (day(0), day(30), 1, "fun", 2, ("B", "C")),
    ]


def test_channel_date_range_uses_only_peak_snapshots(snapshots):
    assert rows_of(reports.channels_by_views(snapshots)) == [
        (1, "ch2", day(2), day(2), 400_000, (("C", 400_000),)),
        (2, "ch1", day(-1), day(0), 300_400, (("A", 400), ("B", 300_000))),
        (3, "ch3", day(2), day(2), 100_001, (("D", 100_001),)),
    ]


def test_trending_days_are_squared_unless_counted_once(snapshots):
    columns = ("channel_name", "total_trending_days", "videos_days.video_title")
    assert rows_of(reports.channels_by_days(snapshots, top_videos=3), *columns) == [
        ("ch1", 18, ("A1", "A1", "A2", "B1", "B1", "B1")),
        ("ch2", 4, ("C1", "C1")),
    ]
    expected = [("ch1", 6, ("A2", "B1")), ("ch2", 2, ("C1",)), ("ch3", 1, ("D1",))]
    assert rows_of(reports.channels_by_days_once(snapshots), *columns) == expected
    assert (
        rows_of(reports.channels_by_days_once(snapshots, top_videos=3), *columns)
        == expected[:2]
    )


def test_best_ratio_requires_over_100000_views_and_allows_zero_dislikes(
    snapshots, categories
):
    assert rows_of(reports.category_best_ratio(snapshots, categories)) == [
        ("24", "Variety", 1, "B", "B1", 60.0, 200_000),
        ("24", "Variety", 2, "D", "D1", None, 100_001),
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize("report", REPORTS[:5], ids=lambda report: report.name)
def test_paginated_report_matches_unpaginated(spark, awkward_dir, report):
    unpaginated_rows = rows_of(report.compute(read_archive_inputs(spark, awkward_dir)))
    expected = {row[:-1]: row[-1] for row in unpaginated_rows}
    pages = report.compute(
        read_archive_inputs(spark, awkward_dir, page_size=3)
    ).collect()
    items_by_key = defaultdict(tuple)
    for *key, items, _page in map(plain, sorted(pages, key=lambda row: row.page)):
        assert len(items) <= 3
        items_by_key[tuple(key)] += items
    assert items_by_key == expected
