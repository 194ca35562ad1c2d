"""Tests for the analytics on small inputs with hand-computed expected results."""

import pytest

from tests.support import rows_of
from tests.tables import day, make_snapshot, create_typed_df
from trendlens.analytics import categories, channels, charts, series, tags
from trendlens.archive.history import build_version_history


def make_video_snapshots(
    video_id: str, views_by_day: dict[int, int], **fields
) -> list[dict]:
    return [
        make_snapshot(video_id, day_offset, views, **fields)
        for day_offset, views in views_by_day.items()
    ]


def test_missing_day_ends_streak_and_is_linearly_interpolated(spark):
    snapshots_df = create_typed_df(
        spark, make_video_snapshots("a", {0: 10, 1: 40, 4: 10}) * 2
    )
    assert rows_of(series.trending_streaks(snapshots_df)) == [
        ("a", 1, day(0), day(1), 2, None, 30),
        ("a", 2, day(4), day(4), 1, 2, 0),
    ]
    filled_rows = rows_of(series.fill_missing_days(snapshots_df))
    assert [row[2:] for row in filled_rows] == [
        (True, 10, 10.0),
        (True, 40, 40.0),
        (False, 40, 30.0),
        (False, 40, 20.0),
        (True, 10, 10.0),
    ]


def test_spike_must_exceed_five_times_median_gain(spark):
    baseline = {0: 0, 1: 10, 2: 30, 3: 60, 4: 100}
    rows = make_video_snapshots("spike", baseline | {5: 226}) + make_video_snapshots(
        "at the limit", baseline | {5: 225}
    )
    rows += make_video_snapshots("after a gap", baseline | {6: 9999})
    assert rows_of(series.detect_view_spikes(create_typed_df(spark, rows))) == [
        ("spike", day(5), 126, 25.0, 4, 5.04)
    ]


def test_reverted_title_counts_as_change(spark):
    rows = make_video_snapshots("a", {0: 0, 1: 10, 9: 500}, title="old")
    rows += make_video_snapshots("a", {2: 30, 3: 70}, title="new")
    snapshots_df = create_typed_df(spark, rows)
    assert rows_of(series.compute_retitle_effect(snapshots_df)) == [
        ("a", day(2), "old", "new", 10.0, 40.0),
        ("a", day(9), "new", "old", None, None),
    ]
    assert rows_of(
        build_version_history(snapshots_df), "version", "valid_to", "title", "days_seen"
    ) == [
        (1, day(2), "old", 2),
        (2, day(9), "new", 2),
        (3, None, "old", 1),
    ]


def test_turnover_skips_missing_days_but_retention_includes_empty_weeks(spark):
    ids_by_day = {0: "ab", 1: "ac", 15: "bc"}
    snapshots_df = create_typed_df(
        spark, [make_snapshot(v, n) for n, ids in ids_by_day.items() for v in ids]
    )
    assert rows_of(charts.compute_daily_chart_turnover(snapshots_df)) == [
        (day(0), 2, 2, 0, 0, 0),
        (day(1), 2, 1, 1, 0, 1),
        (day(15), 2, 0, 1, 1, 1),
    ]
    retention = rows_of(
        charts.compute_weekly_cohort_retention(snapshots_df),
        "weeks_later",
        "active_videos",
    )
    assert retention == [(0, 3), (1, 0), (2, 2)]


def test_rollup_counts_distinct_videos_and_includes_gains_between_weeks(spark):
    rows = make_video_snapshots(
        "a", {5: 10, 6: 30}, channel_title="x"
    ) + make_video_snapshots("a", {7: 35, 8: 36})
    rollup_df = charts.roll_up_view_gains(create_typed_df(spark, rows)).filter(
        "depth <= 1"
    )
    assert rows_of(rollup_df, "depth", "start_date", "views_gained", "videos") == [
        (0, None, 26, 1),
        (1, day(0), 20, 1),
        (1, day(7), 6, 1),
    ]


def test_concentration_of_one_large_and_one_small_channel(spark):
    rows = make_video_snapshots(
        "a", {0: 50, 1: 60}, category_id="1", channel_title="large"
    )
    rows += [make_snapshot("b", 0, 15, category_id="1", channel_title="large")]
    rows += [make_snapshot("c", 0, 25, category_id="1", channel_title="small")]
    concentration_df = categories.compute_channel_concentration(
        create_typed_df(spark, rows)
    )
    assert rows_of(concentration_df) == [("1", 2, 100, 1.0, pytest.approx(0.625), 0.25)]


def test_transitive_renames_resolve_to_one_channel(spark):
    rows = [
        ("a", 0, 5, "Old"),
        ("a", 1, 9, "Mid"),
        ("b", 2, 1, "Mid"),
        ("b", 14, 2, "New"),
    ]
    snapshots_df = create_typed_df(
        spark, [make_snapshot(*row[:3], channel_title=row[3]) for row in rows]
    )
    assert rows_of(channels.group_channel_aliases(snapshots_df)) == [
        (title, "Mid", 3, "New", 2, 11) for title in ("Mid", "New", "Old")
    ]
    assert rows_of(channels.build_leaderboard_history(snapshots_df, limit=1)) == [
        (day(6), 1, "Mid", 10, 2),
        (day(20), 1, "Mid", 10, 2),
    ]


def test_rising_tags_require_tags_in_previous_period(spark):
    rows = [make_snapshot("a", 0, tags="same"), make_snapshot("a", 30, tags="same|new")]
    rows += [
        make_snapshot("b", 31, tags="new"),
        make_snapshot("c", 90, tags="after a pause"),
    ]
    assert rows_of(tags.rising_tags(create_typed_df(spark, rows))) == [
        (day(30), 1, "new", 2, 0, 3.0)
    ]
