"""Tests for archive table guarantees: idempotency, failure recovery and minimal partition rewrites."""

from datetime import datetime, timezone

import pytest

from tests.support import assert_matches_sql, get_file_mtimes, rows_of
from tests.tables import (
    day,
    create_feed_df,
    create_raw_df,
    make_snapshot,
    create_typed_df,
)
from trendlens.archive.keyed import KeyedArchive
from trendlens.archive.loading import TypedSnapshots
from trendlens.archive.quality import profile_columns
from trendlens.archive.weekly_totals import WeeklyTotals
from trendlens.sources.tables import read_feed, read_snapshots
from trendlens.sql_definitions import load_sql_definition


def make_delivery(delivery_id: int, hour: int, *args, **fields) -> dict:
    received_at = datetime(2024, 6, 1, hour, tzinfo=timezone.utc)
    return {
        "delivery_id": delivery_id,
        "received_at": received_at,
        **make_snapshot(*args, **fields),
    }


def new_partitions(table_dir, files_before) -> set[str]:
    new_files = set(get_file_mtimes(table_dir)) - set(files_before)
    return {path.parent.name for path in new_files if path.suffix == ".parquet"}


def test_load_partitions_by_day_and_quarantines_invalid_raw_rows(spark, tmp_path):
    votes = {"likes": 1, "dislikes": 0}
    rows = [make_snapshot("a", 0, " 5 ", **votes), make_snapshot("a", 1, 6, **votes)]
    rows += [
        make_snapshot("", None),
        make_snapshot("b", None),
        make_snapshot("b", 0, "12K", **votes),
    ]
    rows += [make_snapshot("b", 0, -1, **votes)]
    typed_snapshots = TypedSnapshots(spark, str(tmp_path))
    for _ in range(2):
        typed_snapshots.load(create_raw_df(spark, rows))
        accepted_rows = rows_of(
            typed_snapshots.accepted.read(), "trending_date", "views"
        )
        assert accepted_rows == [(day(0), 5), (day(1), 6)]
        assert rows_of(typed_snapshots.quarantine.read(), "reject_reason", "views") == [
            ("bad_counter", "12K"),
            ("bad_date", None),
            ("negative_counter", "-1"),
            ("no_video_id", None),
        ]
    assert new_partitions(tmp_path / "accepted", {}) == {
        f"trending_date={day(n)}" for n in (0, 1)
    }


def test_profile_columns_handles_empty_input(spark):
    profile_df = profile_columns(create_raw_df(spark, [])).drop("column_name")
    assert rows_of(profile_df) == [(0, 0, 0, 0, 0, None)] * 10


def test_merge_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, tmp_path
):
    archive = KeyedArchive(spark, str(tmp_path))
    archive.load(
        create_typed_df(
            spark, [make_snapshot("a", n, 10, title="old") for n in (0, 7, 8)]
        )
    )
    rows_before = rows_of(archive.read())
    files_before = get_file_mtimes(tmp_path)
    deliveries = [
        make_delivery(1, 9, "a", 7, 5),
        make_delivery(2, 8, "a", 7, 99),
        make_delivery(3, 0, "b", 8),
    ]
    feed_df = create_feed_df(spark, deliveries)
    failing_df = feed_df.drop("title").selectExpr(
        "*", "string(raise_error('power cut')) AS title"
    )

    with pytest.raises(Exception, match="power cut"):
        archive.merge(failing_df)
    assert rows_of(archive.read()) == rows_before

    archive.merge(feed_df)
    assert rows_of(
        archive.read(), "video_id", "trending_date", "title", "views", "outcome"
    ) == [
        ("a", day(0), "old", 10, "kept"),
        ("a", day(7), None, 5, "updated"),
        ("a", day(8), "old", 10, "kept"),
        ("b", day(8), None, None, "inserted"),
    ]
    assert new_partitions(tmp_path, files_before) == {f"week={day(7)}"}


def test_merge_is_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    archive = KeyedArchive(spark, str(tmp_path))
    feed_df = read_feed(spark, awkward_dir)
    archive.load(read_snapshots(spark, awkward_dir))
    for predicate in (
        "delivery_id > 40000",
        "delivery_id < 60000",
        "delivery_id > 40000",
    ):
        archive.merge(feed_df.filter(predicate))
    assert_matches_sql(
        archive.read(), load_sql_definition("archive", "upsert_feed"), awkward_dir
    )


def test_refresh_rewrites_only_affected_partitions(spark, tmp_path):
    weekly_totals = WeeklyTotals(spark, str(tmp_path))
    archived_rows = [
        make_snapshot("a", 0, 10),
        make_snapshot("a", 1, 15),
        make_snapshot("a", 7, 20),
    ]
    weekly_totals.load(create_typed_df(spark, archived_rows))
    files_before = get_file_mtimes(tmp_path)
    feed_df = create_feed_df(
        spark, [make_delivery(1, 0, "a", 8, 27), *[make_delivery(2, 0, "b", 8, 1)] * 2]
    )
    for _ in range(2):
        weekly_totals.refresh(feed_df)
        assert rows_of(weekly_totals.read()) == [
            (day(0), None, 1, 5, False),
            (day(7), None, 1, 7, True),
        ]
    assert new_partitions(tmp_path, files_before) == {f"start_date={day(7)}"}


def test_overlapping_refreshes_apply_each_delivery_once(spark, awkward_dir, tmp_path):
    weekly_totals = WeeklyTotals(spark, str(tmp_path))
    feed_df = read_feed(spark, awkward_dir)
    weekly_totals.load(read_snapshots(spark, awkward_dir))
    for predicate in ("delivery_id > 40000", "delivery_id < 60000"):
        weekly_totals.refresh(feed_df.filter(predicate))
    reference_sql = load_sql_definition("archive", "refresh_weekly_totals")
    assert_matches_sql(weekly_totals.read(), reference_sql, awkward_dir)
