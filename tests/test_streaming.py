"""Test the streaming jobs with out-of-order data, duplicate deliveries and crashes.

Normal replays are covered elsewhere.
"""

from datetime import datetime, timezone
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql, rows_of, create_isolated_session
from tests.tables import FEED_SCHEMA, csv_text, day, create_df, make_snapshot
from trendlens.cli import main
from trendlens.sources.tables import read_categories
from trendlens.sql_definitions import load_sql_definition
from trendlens.storage.versioned import VersionedTable
from trendlens.streaming import intake, rankings, videos

NOW = datetime(2024, 6, 1, tzinfo=timezone.utc)
FEW_PARTITIONS = {"spark.sql.shuffle.partitions": "2"}
FEED_JOBS = {
    "delivery_router": intake.DeliveryRouter,
    "feed_health": intake.FeedHealthMonitor,
    "latest_video_state": videos.LatestVideoState,
    "trending_streaks": videos.TrendingStreaks,
    "view_surges": videos.ViewSurges,
    "weekly_top_category": rankings.WeeklyTopCategory,
    "period_top_tags": rankings.PeriodTopTags,
    "channels_by_views": rankings.ChannelsByViews,
    "category_best_ratio": rankings.CategoryBestRatio,
}


@pytest.fixture(scope="module")
def session(spark):
    return create_isolated_session(spark, FEW_PARTITIONS)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(inbox):
    """Return a function that writes snapshots as new deliveries and runs the job once per call."""
    ids = count()

    def write_and_run(job, *snapshots):
        rows = [
            {"delivery_id": next(ids), "received_at": NOW, **row} for row in snapshots
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, FEED_SCHEMA), inbox / f"{next(ids)}.parquet"
        )
        job.catch_up(job.watch(str(inbox)))

    return write_and_run


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", FEED_JOBS)
def test_output_matches_sql_after_out_of_order_data_and_crash(
    spark, awkward_dir, tmp_path_factory, name
):
    session = create_isolated_session(spark, FEW_PARTITIONS)
    inbox, job_dir = (
        tmp_path_factory.mktemp(f"{name}-{suffix}") for suffix in ("inbox", "job")
    )
    category_args = (
        [read_categories(session, awkward_dir)] if "category" in name else []
    )
    job = FEED_JOBS[name](session, str(job_dir), *category_args)
    # The feed is in random order, so the three batches are out of order and share duplicates.
    feed = pq.read_table(f"{awkward_dir}/snapshot_feed.parquet")
    for index, batch in enumerate(feed.to_batches(max_chunksize=len(feed) // 3 + 1)):
        pq.write_table(pa.Table.from_batches([batch]), inbox / f"{index}.parquet")
    stream = job.watch(str(inbox), files_per_batch=1)

    def crash_after_second_batch(batch_df, batch_id):
        type(job).commit(job, batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "commit", crash_after_second_batch)
        with pytest.raises(StreamingQueryException, match="power cut"):
            job.catch_up(stream)
    job.catch_up(stream)
    assert_matches_sql(job.read(), load_sql_definition("streaming", name), awkward_dir)


def test_recovers_from_crash_between_table_commits(
    session, tmp_path, deliver, monkeypatch
):
    job = rankings.ChannelsByViews(session, f"{tmp_path}/job")
    deliver(
        job,
        make_snapshot("a", 0, 10, channel_title="c"),
        make_snapshot("b", 3, 1, channel_title="c"),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job.tallies, "add", None)
        deliver(job, make_snapshot("a", 5, 30, channel_title="c"))
    deliver(job, make_snapshot("a", 6, 20, channel_title="c"))
    assert rows_of(job.read()) == [(1, "c", day(3), day(5), 31, 2)]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "name",
    ["weekly_top_category", "channels_by_views", "trending_streaks", "view_surges"],
)
def test_micro_batch_scans_few_historical_files(spark, tmp_path_factory, name):
    inbox, job_dir = (
        tmp_path_factory.mktemp(f"long-{name}-{suffix}") for suffix in ("inbox", "job")
    )
    job = FEED_JOBS[name](
        create_isolated_session(spark, {"spark.sql.shuffle.partitions": "1"}),
        str(job_dir),
        *(
            [create_df(spark, "id title", [("1", "Songs")])]
            if "category" in name
            else []
        ),
    )

    def write_deliveries(week, *days):
        rows = [
            make_snapshot(
                f"v{week}", 7 * week + n, 200_000 << n, channel_title=f"c{week}"
            )
            | {"delivery_id": 7 * week + n, "received_at": NOW}
            for n in days
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, FEED_SCHEMA), inbox / f"{week}-{days[0]}.parquet"
        )

    for week in range(30):
        write_deliveries(week, 2, 3)
    job.catch_up(job.watch(str(inbox), files_per_batch=1))

    scanned_files = set()
    for table in (
        table for table in vars(job).values() if isinstance(table, VersionedTable)
    ):

        def record_scan(paths, original_scan=table._scan):
            scanned_files.update((df := original_scan(paths)).inputFiles())
            return df

        table._scan = record_scan
    write_deliveries(29, 4)
    job.catch_up(job.watch(str(inbox)))
    assert len(list(job_dir.rglob("*.parquet"))) >= 30
    assert (
        0
        < len([path for path in scanned_files if "commit=0000000030" not in path])
        <= 5
    )


def test_promotes_unchanged_channel_when_top_channel_views_drop(
    session, tmp_path, deliver
):
    job = rankings.ChannelsByViews(session, f"{tmp_path}/job", limit=1)
    deliver(
        job,
        make_snapshot("a", 0, 10, channel_title="c"),
        make_snapshot("b", 9, 8, channel_title="d"),
    )
    deliver(job, make_snapshot("x", None, -5, channel_title="c"))
    assert rows_of(job.read(), "channel_name", "total_views") == [("d", 8)]
    deliver(job, make_snapshot("x", 40, 1, channel_title="c"))
    assert rows_of(job.read()) == [(1, "c", day(0), day(40), 11, 2)]


def test_late_snapshot_merges_two_streaks(session, tmp_path, deliver):
    job = videos.TrendingStreaks(session, f"{tmp_path}/job")
    deliver(
        job, make_snapshot("a", 0, 1), make_snapshot("a", 2, 9), make_snapshot("b", 0)
    )
    assert len(rows_of(job.read())) == 3
    deliver(job, make_snapshot("a", 1, 5))
    assert rows_of(job.read()) == [
        ("a", day(0), day(2), 3, 9),
        ("b", day(0), day(0), 1, None),
    ]


def test_video_category_change_reranks_both_categories(session, tmp_path, deliver):
    def make_rated_snapshot(video_id, category_id, likes):
        return make_snapshot(
            video_id, 0, 200_000, category_id=category_id, likes=likes, dislikes=1
        )

    categories_df = create_df(session, "id title", [("1", "Songs"), ("2", "Sketches")])
    job = rankings.CategoryBestRatio(session, f"{tmp_path}/job", categories_df, limit=1)
    deliver(job, make_rated_snapshot("a", "1", 9), make_rated_snapshot("b", "1", 5))
    assert rows_of(job.read(), "category_id", "video_id") == [("1", "a")]
    deliver(job, make_rated_snapshot("a", "2", 10))
    assert rows_of(job.read(), "category_id", "video_id") == [("1", "b"), ("2", "a")]


def test_each_export_is_loaded_once_across_restarts(spark, tmp_path, inbox):
    command = [
        "live",
        "csv_ingest",
        "--inbox",
        str(inbox),
        "--output",
        f"{tmp_path}/job",
    ]
    text = csv_text(
        [
            make_snapshot("a", 0, 1),
            {**make_snapshot("b", 0), "trending_date": "pending"},
        ]
    )
    for name in ("xa_videos_1.csv", "xa_videos_2.csv", "xa_videos_2.csv"):
        (inbox / name).write_text(text)
        main(command)
    job = intake.CsvIngest(spark, f"{tmp_path}/job")
    assert rows_of(job.read(), "file_name", "views") == [
        (f"xa_videos_{n}.csv", 1) for n in (1, 2)
    ]
    assert rows_of(job.quarantine.read(), "trending_date") == [("pending",)] * 2


def test_raises_if_tables_exist_without_checkpoint(session, tmp_path, deliver):
    job = videos.TrendingStreaks(session, f"{tmp_path}/job")
    job.table.add(job.read(), 0)
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        deliver(job, make_snapshot("a", 0, 1))


def test_running_job_processes_new_deliveries(session, tmp_path, inbox):
    job = videos.LatestVideoState(session, f"{tmp_path}/job")
    query = job.start(job.watch(str(inbox)), every="100 milliseconds")
    try:
        for index in range(2):
            row = {
                "delivery_id": index,
                "received_at": NOW,
                **make_snapshot("a", index, 9 - index),
            }
            pq.write_table(
                pa.Table.from_pylist([row], FEED_SCHEMA), inbox / ".incomplete"
            )
            (inbox / ".incomplete").rename(inbox / f"{index}.parquet")
            query.processAllAvailable()
            assert rows_of(job.read(), "views", "peak_views") == [(9 - index, 9)]
    finally:
        query.stop()


def test_running_job_does_not_modify_caller_session(session, tmp_path, deliver):
    original_conf = dict(session.conf.getAll)
    captured_confs = []
    job = videos.LatestVideoState(session, f"{tmp_path}/job")

    def capture_confs_and_commit(batch_df, batch_id):
        captured_confs.extend(
            [dict(session.conf.getAll), dict(batch_df.sparkSession.conf.getAll)]
        )
        type(job).commit(job, batch_df, batch_id)

    job.commit = capture_confs_and_commit
    deliver(job, make_snapshot("a", 0, 1))
    caller_conf, job_conf = captured_confs
    assert caller_conf == original_conf == dict(session.conf.getAll)
    assert "RocksDB" in job_conf["spark.sql.streaming.stateStore.providerClass"]
    assert FEW_PARTITIONS.items() <= job_conf.items()
    assert not job.spark.streams.active
