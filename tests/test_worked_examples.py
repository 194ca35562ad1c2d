"""Test jobs end to end against hand-computed results for ties, nulls and boundary values."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from tests.support import assert_same_rows, rows_of
from tests.tables import category_json, csv_text, day, make_snapshot, write_tables
from trendlens.registry import find_jobs
from trendlens.streaming.intake import DeliveryRouter

JOBS = find_jobs()
HIGH_VIEW_COUNT = 100_001
Z_SQUARED = 1.96**2


def timestamp_at_hour(hour_offset: int) -> datetime:
    """Return the UTC timestamp `hour_offset` hours after the start of day 0."""
    return datetime(2024, 3, 18, tzinfo=timezone.utc) + timedelta(hours=hour_offset)


def make_delivery(delivery_id: int, received_hour: int, *args, **fields) -> dict:
    return {
        "delivery_id": delivery_id,
        "received_at": timestamp_at_hour(received_hour),
    } | make_snapshot(*args, **fields)


def rated(video_id, day_offset, views, likes, dislikes, **fields) -> dict:
    return make_snapshot(
        video_id, day_offset, views, likes=likes, dislikes=dislikes, **fields
    )


def make_view_gain_snapshots(video_id, first_day, view_gain, **fields) -> list[dict]:
    return [
        make_snapshot(video_id, first_day + n, n * view_gain, **fields) for n in (0, 1)
    ]


# Maps each job name to its input archive snapshots and expected output rows.
ARCHIVE_CASES = {
    "analytics.latest_snapshots": (
        [
            make_snapshot("a", 0, 99, title="older"),
            make_snapshot("a", 1, None, title="no views"),
            make_snapshot("a", 1, 5, title="b", category_id="2"),
            make_snapshot("a", 1, 5, title="B", category_id="1"),
            make_snapshot("a", 1, 5),
            make_snapshot("u", None, 1, category_id="01"),
            make_snapshot(None, 3, 1),
        ],
        [
            ("a", day(1), "B", None, "1", None, 5, None, None, None, "Songs"),
            ("u", None, None, None, "01", None, 1, None, None, None, None),
        ],
    ),
    "analytics.peaks_within_channels": (
        [
            *(
                make_snapshot("a", n, views, channel_title="c")
                for n, views in [(0, 6), (1, 6), (2, 1)]
            ),
            make_snapshot(None, None, 6, channel_title="c"),
            make_snapshot("b", 4, None, channel_title="c"),
            make_snapshot("a", 3, 0),
        ],
        [
            ("c", "a", day(1), 6, 1, 0.5),
            ("c", None, None, 6, 2, 0.5),
            ("c", "b", day(4), None, 3, None),
            (None, "a", day(3), 0, 1, None),
        ],
    ),
    "analytics.ratio_percentiles": (
        [
            rated("a", 0, HIGH_VIEW_COUNT - 1, 99, 1),
            rated("a", 1, HIGH_VIEW_COUNT, 1, 2),
            rated("b", None, HIGH_VIEW_COUNT, 4, 2),
            rated("b", 0, HIGH_VIEW_COUNT + 1, 2, 1),
            rated(None, 0, HIGH_VIEW_COUNT, 6, 3),
            rated("z", 0, HIGH_VIEW_COUNT, 5, 0),
        ],
        [
            ("a", None, None, HIGH_VIEW_COUNT, 0.5, 1 / 3),
            ("b", None, None, HIGH_VIEW_COUNT + 1, 2.0, 1.0),
            (None, None, None, HIGH_VIEW_COUNT, 2.0, 1.0),
            ("z", None, None, HIGH_VIEW_COUNT, None, None),
        ],
    ),
    "analytics.days_ranking": (
        [make_snapshot("a", 2)] * 2
        + [make_snapshot("B", 0), make_snapshot("B", 70), make_snapshot("c", None)],
        [
            ("B", 1, 1, 2, 2, day(0), day(70)),
            ("a", 2, 1, 2, 1, day(2), day(2)),
            ("c", 3, 3, 1, 0, None, None),
        ],
    ),
    "analytics.daily_counter_gains": (
        [
            rated("a", 0, 10, 5, 1),
            rated("a", 0, 10, 4, 9),
            rated("a", 3, 30, 4, None),
            rated("a", 4, None, 4, 2),
        ],
        [
            ("a", day(0), 10, None, None, None, None, False),
            ("a", day(3), 30, 3, 20, -1, None, True),
            ("a", day(4), None, 1, None, 0, None, False),
        ],
    ),
    "analytics.daily_chart_moves": (
        [
            *(
                make_snapshot("a", n, views)
                for n, views in [(0, 5), (1, 6), (2, None), (3, 7)]
            ),
            *(make_snapshot("b", n, views) for n, views in [(0, 5), (1, 1), (1, 9)]),
        ],
        [
            (day(0), "a", 5, 1, None, None, 1),
            (day(0), "b", 5, 2, None, None, 2),
            (day(1), "b", 9, 1, 2, 1, 1),
            (day(1), "a", 6, 2, 1, -1, 1),
            (day(3), "a", 7, 1, None, None, 1),
        ],
    ),
    "analytics.period_coverage": (
        [make_snapshot(None, n) for n in (-1, 0, 29, 29, 60, None)],
        [
            (1, day(-30), day(0), 1, 1),
            (2, day(0), day(30), 2, 3),
            (3, day(60), day(90), 1, 1),
        ],
    ),
    "analytics.weekly_category_ranking": (
        [
            *make_view_gain_snapshots("a", 0, 4, category_id="2"),
            *make_view_gain_snapshots("b", 5, 4, category_id="10"),
            *make_view_gain_snapshots("over the weekend", 6, 99, category_id="1"),
            *[make_snapshot("c", 0)] * 2,
            *make_view_gain_snapshots("a", 7, 0, category_id="2"),
        ],
        [
            (day(0), "10", "Sketches", 1, 4, 1, 0.5, None),
            (day(0), "2", "Sketches", 1, 4, 2, 0.5, None),
            (day(0), None, None, 1, None, 3, None, None),
            (day(7), "2", "Sketches", 1, 0, 1, None, 2),
        ],
    ),
    "analytics.rolling_category_reach": (
        [
            *[make_snapshot("a", 0, category_id="1", channel_title="c")] * 2,
            make_snapshot("a", 6, category_id="1"),
            make_snapshot("a", 7, category_id="99"),
            make_snapshot("no category", 20),
        ],
        [
            *(("1", day(n), 1, 1, 1) for n in range(6)),
            ("1", day(6), 1, 1, 2),
            ("1", day(7), 1, 0, 1),
            ("99", day(7), 1, 0, 1),
        ],
    ),
    "analytics.best_approval": (
        [
            rated("a", 0, HIGH_VIEW_COUNT, 900, 0, category_id="1"),
            rated("a", 1, HIGH_VIEW_COUNT, 2, 0, category_id="1"),
            rated("a", 2, HIGH_VIEW_COUNT, 7, -1, category_id="1"),
            rated("b", 0, HIGH_VIEW_COUNT, 2, 0, category_id="1"),
            rated("c", 0, HIGH_VIEW_COUNT, 50, 50, category_id="1"),
            rated("few views", 0, HIGH_VIEW_COUNT - 1, 9, 0, category_id="1"),
            rated("no likes", 0, HIGH_VIEW_COUNT, 0, 0, category_id="1"),
            rated("unlisted", 0, HIGH_VIEW_COUNT, 9, 0, category_id="99"),
        ],
        [
            ("1", "Songs", 1, "c", 50, 50, 0.5 - 0.98 / (100 + Z_SQUARED) ** 0.5),
            ("1", "Songs", 2, "a", 2, 0, 2 / (2 + Z_SQUARED)),
            ("1", "Songs", 3, "b", 2, 0, 2 / (2 + Z_SQUARED)),
        ],
    ),
    "analytics.channel_scorecard": (
        [
            rated("a", 0, 10, 100, 1, channel_title="c"),
            *[rated("a", 1, 10, 3, 1, channel_title="c")] * 2,
            rated("b", 5, 15, 6, 1, channel_title="c"),
            make_snapshot("n", None, channel_title="c"),
            rated("x", None, None, 1, 0, channel_title="C"),
            make_snapshot(None, 9, 99, channel_title="c"),
        ],
        [
            ("c", 3, 3, day(0), day(5), 25, 12.5, 4.5, "b"),
            ("C", 1, 0, *[None] * 5, "x"),
        ],
    ),
    "analytics.video_tag_index": (
        [
            make_snapshot("a", 0, tags='pop|"pop"|" Pop"'),
            make_snapshot("a", 90, tags="pop"),
            make_snapshot("a", None, tags=""),
            make_snapshot("b", 0),
        ],
        [
            ("a", "pop", day(0), day(90), 2),
            ("a", " Pop", day(0), day(0), 1),
            ("a", "", None, None, 0),
        ],
    ),
    "analytics.period_tag_frequency": (
        [
            make_snapshot("a", 0, tags="x|x", channel_title="c"),
            make_snapshot("a", 1, tags='x|"x"', channel_title="d"),
            make_snapshot("a", 29, tags="x|"),
            make_snapshot("a", 30, tags="x"),
            make_snapshot(None, 0, tags="x", channel_title="e"),
        ],
        [(day(0), "x", 3, 1, 2), (day(0), "", 1, 1, 0), (day(30), "x", 1, 1, 0)],
    ),
    "analytics.distinctive_tags": (
        [
            *[make_snapshot("a", None, category_id="1", tags="all|a|B")] * 2,
            make_snapshot("b", 0, category_id="1", tags="all"),
            *(
                make_snapshot(video_id, 0, category_id="99", tags="all")
                for video_id in "ac"
            ),
            make_snapshot("no category", 0, tags="all"),
        ],
        [
            ("1", "Songs", 1, "all", 2, 4, 1.0),
            ("1", "Songs", 2, "B", 1, 1, 1.0),
            ("1", "Songs", 3, "a", 1, 1, 1.0),
            ("99", None, 1, "all", 2, 4, 1.0),
        ],
    ),
    "analytics.weekly_top_tags_by_views": (
        [
            make_snapshot("a", 0, 1, tags="y|x|x"),
            make_snapshot("a", 6, 8),
            make_snapshot("a", 3, None, tags="no views"),
            make_snapshot("a", 7, 99, tags="next week"),
            *[make_snapshot("b", 0, 5, tags="y")] * 2,
        ],
        [(day(0), 1, "x", 1, 7), (day(0), 2, "y", 2, 7)],
    ),
    "archive.category_id_audit": (
        [
            make_snapshot("a", 0, category_id=category_id)
            for category_id in ("1", "1", "01", "10", None)
        ]
        + [make_snapshot(None, None, category_id="1")],
        [
            ("1", "Songs", "ok", 3, 1),
            ("01", None, "unlisted", 1, 1),
            ("10", "Sketches", "not_assignable", 1, 1),
            ("2", "Sketches", "unused", 0, 0),
            ("30", "Never Used", "unused", 0, 0),
            (None, None, "missing", 1, 1),
        ],
    ),
    "archive.one_snapshot_per_day": (
        [
            make_snapshot("a", 0, "012", likes="n/a"),
            make_snapshot("a", 0, " 12 "),
            *(make_snapshot("a", 1, 9, title=title) for title in (None, "b", "B")),
            make_snapshot("a", None, 1),
        ],
        [
            ("a", day(0), *[None] * 4, 12, *[None] * 3, 2, False),
            ("a", day(1), "B", *[None] * 3, 9, *[None] * 3, 3, True),
        ],
    ),
}

FEED_CASES = {
    "streaming.feed_health": (
        [*[make_delivery(1, 23, "a", 0, 5)] * 2, make_delivery(2, 24, "a", None, 5)],
        [
            (timestamp_at_hour(0), timestamp_at_hour(24), 2, 1, 1, 0, 0),
            *(
                (timestamp_at_hour(start), timestamp_at_hour(start + 24), 3, 2, 1, 1, 0)
                for start in (6, 12, 18)
            ),
            (timestamp_at_hour(24), timestamp_at_hour(48), 1, 1, 0, 1, None),
        ],
    ),
    "streaming.delivery_router": (
        [
            *[make_delivery(1, 71, "a", 0, 5)] * 2,
            make_delivery(2, 72, "a", 0, 5),
            make_delivery(3, 0, "a", 1, "1K"),
        ],
        [
            (1, timestamp_at_hour(71), "a", day(0), 5, 2, "on_time"),
            (2, timestamp_at_hour(72), "a", day(0), 5, 3, "late"),
            (3, timestamp_at_hour(0), "a", day(1), None, -1, "invalid"),
        ],
    ),
    "streaming.view_surges": (
        [
            *[make_delivery(1, 0, "a", 1, 150_000)] * 2,
            make_delivery(2, 9, "a", 0, 100_000),
            make_delivery(3, 9, "a", 0, 100_001),
            make_delivery(4, 9, "a", 0, 0),
            make_delivery(5, 0, "a", 3, 900_000),
            make_delivery(6, 0, "b", 0, 1),
            make_delivery(7, 0, "b", 1, 100_000),
        ],
        [(1, 2, "a", day(1), 150_000, 100_000)],
    ),
    "streaming.period_top_tags": (
        [
            make_delivery(1, 0, "a", 0, tags="z|z|" + "|".join("abcdefghij")),
            make_delivery(2, 0, "a", 29, tags="z"),
            make_delivery(3, 0, "a", 30, tags='"z"'),
            make_delivery(4, 9, "b", 5, tags="z"),
            make_delivery(5, 9, None, 5, tags="j"),
        ],
        [
            (day(0), day(30), 1, "z", 2),
            *(
                (day(0), day(30), rank, tag, 1)
                for rank, tag in enumerate("abcdefghi", 2)
            ),
            (day(30), day(60), 1, "z", 1),
        ],
    ),
    "streaming.weekly_top_category": (
        [
            *[make_delivery(1, 0, "resent", 7, 5, category_id="1")] * 2,
            make_delivery(2, 0, "a", 6, 9, category_id="2"),
            make_delivery(3, 9, "a", 0, 5, category_id="2"),
            make_delivery(4, 0, "b", 1, 4),
            make_delivery(5, 0, "b", 1, 0),
        ],
        [(day(0), day(6), "2", "Sketches", 1, 4)],
    ),
}

EXPORTS = {
    "xa_videos_1.csv": csv_text(
        [*make_view_gain_snapshots("a", 0, 3, category_id="1"), make_snapshot("b", 4)]
    ),
    "xa_videos_2.csv": csv_text(
        [make_snapshot("b", 4), make_snapshot("c", 2), make_snapshot("d", 0)],
        end="\r\n",
    ),
    "xb_videos_1.csv": csv_text(
        [*make_view_gain_snapshots("a", 5, 1, category_id="1"), make_snapshot("b", 4)]
    ),
    "xb_videos_2.csv": csv_text([make_snapshot("c", 0), make_snapshot("d", None)]),
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("job", [*ARCHIVE_CASES, *FEED_CASES])
def test_job_output_matches_expected_rows(spark, tmp_path_factory, job):
    rows, expected = (ARCHIVE_CASES | FEED_CASES)[job]
    table_name = "snapshots" if job in ARCHIVE_CASES else "feed"
    data_dir = write_tables(
        tmp_path_factory.mktemp(f"worked-{job}"), **{table_name: rows}
    )
    assert_same_rows(JOBS[job](spark, data_dir).collect(), expected)


def test_invalid_deliveries_preserve_raw_values(spark, tmp_path):
    feed = [make_delivery(1, 0, "a", 0, " 12K") | {"trending_date": "24.30.02"}]
    JOBS["streaming.delivery_router"](
        spark, write_tables(tmp_path, feed=feed), f"{tmp_path}/job"
    )
    invalid_df = DeliveryRouter(spark, f"{tmp_path}/job").invalid.read()
    assert rows_of(invalid_df, "trending_date", "views") == [("24.30.02", " 12K")]


def test_market_overlap_ignores_null_dates(spark, tmp_path):
    overlap_df = JOBS["analytics.market_video_overlap"](
        spark, write_tables(tmp_path, exports=EXPORTS)
    )
    assert rows_of(overlap_df) == [("xa", "xb", 3, 0.75, 1, 1, 1.0)]


def test_writes_partition_per_market_despite_malformed_category_json(spark, tmp_path):
    documents = {"xa": category_json(), "xb": category_json()[:-9]}
    data_dir = write_tables(tmp_path, exports=EXPORTS, category_files=documents)
    weekly_df = JOBS["analytics.market_weekly_top_category"](
        spark, data_dir, f"{tmp_path}/out"
    )
    assert rows_of(weekly_df) == [
        ("xa", day(0), "1", "Songs", 1, 3),
        ("xb", day(0), "1", None, 1, 1),
    ]
    partition_dirs = {
        path.parent.name for path in Path(tmp_path, "out").rglob("*.json")
    }
    assert partition_dirs == {"market=xa", "market=xb"}
