"""Replay stored data through the streaming jobs to backfill their tables or test a change.

The input is written in batches. After each one, the job processes the available data and stops, so
every batch after the first restarts from the checkpoint. Each function returns the job's output,
stored in `output_dir` or, by default, at a new path in the shared checkpoint directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, unix_seconds

from trendlens.sources.raw_files import restore_files
from trendlens.sources.tables import read_categories, read_table
from trendlens.storage.filesystem import Folder
from trendlens.storage.workspace import generate_unique_path
from trendlens.streaming.intake import CsvIngest, DeliveryRouter, FeedHealthMonitor
from trendlens.streaming.live_job import StreamingJob
from trendlens.streaming.rankings import (
    CategoryBestRatio,
    ChannelsByViews,
    PeriodTopTags,
    WeeklyTopCategory,
)
from trendlens.streaming.videos import LatestVideoState, TrendingStreaks, ViewSurges


def replay_feed(
    job: StreamingJob, deliveries_df: DataFrame, num_batches: int = 2
) -> DataFrame:
    """Replay raw deliveries through a new job in `received_at` order."""
    input_dir = _create_input_dir(job)
    for batch_df in _split_into_batches(
        deliveries_df, unix_seconds("received_at"), num_batches
    ):
        batch_df.selectExpr(*job.columns).write.mode("append").parquet(input_dir)
        job.catch_up(job.watch(input_dir))
    return job.read()


def replay_exports(
    job: StreamingJob, files: DataFrame, num_batches: int = 2
) -> DataFrame:
    """Replay a table of CSV exports through a new job as files, in arbitrary order."""
    input_dir = _create_input_dir(job)
    for batch_df in _split_into_batches(files, F.hash("file_name"), num_batches):
        restore_files(batch_df, input_dir)
        job.catch_up(job.watch(input_dir))
    return job.read()


def _create_input_dir(job: StreamingJob) -> str:
    input_dir = Folder(job.spark, f"{job.path}/inbox")
    if input_dir.exists():
        raise FileExistsError(f"{job.path} already holds a replay")
    return input_dir.uri


def _split_into_batches(
    df: DataFrame, sort_key: Column, num_batches: int
) -> list[DataFrame]:
    """Split `df` into roughly equal batches by ascending ranges of the numeric `sort_key`."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        df.agg(percentile_approx(sort_key, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    batch_index = sum(
        ((sort_key > bound).cast("int") for bound in bounds or []), start=lit(0)
    )
    return [df.filter(batch_index == index) for index in range(num_batches)]


def _path(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or generate_unique_path(spark, "replay")


def _replay_stored_feed(job: StreamingJob, data_dir: str) -> DataFrame:
    return replay_feed(job, read_table(job.spark, data_dir, "snapshot_feed"))


def run_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all CSV exports and return the typed table."""
    job = CsvIngest(spark, _path(spark, output_dir))
    return replay_exports(job, read_table(spark, data_dir, "snapshot_files"))


def run_delivery_router(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed and return the deduplicated deliveries with their routes."""
    return _replay_stored_feed(
        DeliveryRouter(spark, _path(spark, output_dir)), data_dir
    )


def run_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed and return health metrics for 24-hour windows sliding every 6 hours."""
    return _replay_stored_feed(
        FeedHealthMonitor(spark, _path(spark, output_dir)), data_dir
    )


def run_latest_video_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed and return each video's latest state."""
    return _replay_stored_feed(
        LatestVideoState(spark, _path(spark, output_dir)), data_dir
    )


def run_trending_streaks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed and return each video's trending streaks."""
    return _replay_stored_feed(
        TrendingStreaks(spark, _path(spark, output_dir)), data_dir
    )


def run_view_surges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed and return all view surge alerts."""
    return _replay_stored_feed(ViewSurges(spark, _path(spark, output_dir)), data_dir)


def run_weekly_top_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed and return each week's top category."""
    categories = read_categories(spark, data_dir)
    return _replay_stored_feed(
        WeeklyTopCategory(spark, _path(spark, output_dir), categories), data_dir
    )


def run_period_top_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed and return the 10 most used tags per 30-day period."""
    return _replay_stored_feed(PeriodTopTags(spark, _path(spark, output_dir)), data_dir)


def run_channels_by_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed and return the top 20 channels by views."""
    return _replay_stored_feed(
        ChannelsByViews(spark, _path(spark, output_dir)), data_dir
    )


def run_category_best_ratio(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed and return each category's top 10 videos by like/dislike ratio."""
    categories = read_categories(spark, data_dir)
    return _replay_stored_feed(
        CategoryBestRatio(spark, _path(spark, output_dir), categories), data_dir
    )
