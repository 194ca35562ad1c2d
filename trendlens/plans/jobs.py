"""Job entry points that run the reports against the tables in a data directory.

Publishing jobs write to `output_dir`, which defaults to a unique path in the shared checkpoint
directory, and return the results read back from that location.
"""

from pyspark.sql import DataFrame, SparkSession

from trendlens.plans import catalog, reports
from trendlens.plans.catalog import Inputs, Report
from trendlens.plans.published import summarize_documents, summarize_pages, read_entries
from trendlens.plans.publishing import (
    Layout,
    publish_from_files,
    publish_report,
    publish_reports,
)
from trendlens.sources.market_files import (
    restore_category_files,
    restore_snapshot_files,
)
from trendlens.sources.tables import read_categories, read_snapshots
from trendlens.storage.workspace import generate_unique_path

PAGE_SIZE = 1000


def read_archive_inputs(
    spark: SparkSession, data_dir: str, page_size: int | None = None
) -> Inputs:
    """Read the home market's archived snapshots and categories."""
    return Inputs(
        read_snapshots(spark, data_dir), read_categories(spark, data_dir), page_size
    )


def _run(
    report: Report, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    output_dir = output_dir or generate_unique_path(spark, "reports")
    publish_report(
        report, read_archive_inputs(spark, data_dir), output_dir, Layout.ENTRIES
    )
    return report.to_rows(read_entries(spark, report, output_dir))


def run_longest_trending(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the top 10 videos by trending days."""
    return _run(catalog.LONGEST_TRENDING, spark, data_dir, output_dir)


def run_weekly_top_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the category that gained the most views in each week."""
    return _run(catalog.WEEKLY_TOP_CATEGORY, spark, data_dir, output_dir)


def run_period_top_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the 10 most used tags of each 30-day period."""
    return _run(catalog.PERIOD_TOP_TAGS, spark, data_dir, output_dir)


def run_channels_by_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the top 20 channels by views."""
    return _run(catalog.CHANNELS_BY_VIEWS, spark, data_dir, output_dir)


def run_channels_by_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the channels of the 10 longest-trending videos."""
    return _run(catalog.CHANNELS_BY_DAYS, spark, data_dir, output_dir)


def run_category_best_ratio(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the top 10 videos per category by like/dislike ratio."""
    return _run(catalog.CATEGORY_BEST_RATIO, spark, data_dir, output_dir)


def run_top_video_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all snapshots of the 10 longest-trending videos."""
    return reports.top_video_snapshots(read_snapshots(spark, data_dir))


def run_period_top_tags_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 tags in each 30-day period by distinct video count."""
    return reports.period_top_tags(read_snapshots(spark, data_dir), count_once=True)


def run_channels_by_days_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 channels by total trending days across all their videos."""
    return reports.channels_by_days_once(read_snapshots(spark, data_dir))


def run_period_top_tags_paged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag report with video arrays paginated to bound row size."""
    return catalog.PERIOD_TOP_TAGS.compute(
        read_archive_inputs(spark, data_dir, PAGE_SIZE)
    )


def run_channels_by_views_paged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel views report with video arrays paginated to bound row size."""
    return catalog.CHANNELS_BY_VIEWS.compute(
        read_archive_inputs(spark, data_dir, PAGE_SIZE)
    )


def run_period_top_tags_once_paged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period's top tags by distinct video count, with paginated video arrays."""
    snapshots_df = read_snapshots(spark, data_dir)
    return reports.period_top_tags(snapshots_df, count_once=True, page_size=PAGE_SIZE)


def run_channels_by_days_once_paged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top channels by trending days across all videos, with paginated video arrays."""
    return reports.channels_by_days_once(
        read_snapshots(spark, data_dir), page_size=PAGE_SIZE
    )


def run_all_reports_paged(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all six reports from the archive as paginated rows and summarize each page."""
    output_dir = output_dir or generate_unique_path(spark, "reports")
    publish_reports(
        read_archive_inputs(spark, data_dir, PAGE_SIZE), output_dir, Layout.ROWS
    )
    return summarize_pages(spark, output_dir)


def run_all_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    category_market: str = "xa",
) -> DataFrame:
    """Publish all six documents from the raw exports of all markets and summarize their entries.

    Category names are taken from `category_market`.
    """
    output_dir = output_dir or generate_unique_path(spark, "reports")
    category_json_path = (
        f"{restore_category_files(spark, data_dir)}/{category_market}.json"
    )
    publish_from_files(
        spark, restore_snapshot_files(spark, data_dir), category_json_path, output_dir
    )
    return summarize_documents(spark, output_dir)
