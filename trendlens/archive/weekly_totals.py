"""Weekly category totals, updated incrementally from the feed without rescanning the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from trendlens.plans import steps
from trendlens.sources.tables import read_feed, read_snapshots
from trendlens.storage.versioned import DatePartitionedTable
from trendlens.storage.workspace import generate_unique_path

_GROUP_COLUMNS = ["video_id", "category_id", "start_date"]
_SUMMARY_SCHEMA = """
    video_id string, category_id string, start_date date, archived_rows bigint,
    min_delivery bigint, max_delivery bigint, min_views bigint, max_views bigint"""
_TOTALS_SCHEMA = """
    start_date date, category_id string, number_of_videos bigint, total_views bigint,
    refreshed boolean"""


class WeeklyTotals:
    """Materialized totals per week and category, and the per-video summaries they derive from.

    A video counts toward a week once it has two snapshots in it. To detect this, the summary needs
    only the min and max delivery id, so replaying a delivery is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.videos = DatePartitionedTable(
            spark, f"{path}/videos", _SUMMARY_SCHEMA, "start_date"
        )
        self.totals = DatePartitionedTable(
            spark, f"{path}/totals", _TOTALS_SCHEMA, "start_date"
        )

    def load(self, snapshots: DataFrame) -> None:
        """Rebuild the summaries and totals from archive snapshots."""
        summaries = _to_summaries(
            snapshots.withColumn("delivery_id", expr("bigint(NULL)"))
        )
        self.videos.replace(_merge_summaries(summaries))
        self.totals.replace(_aggregate_totals(self.videos.read()))

    def refresh(self, deliveries: DataFrame) -> None:
        """Merge deliveries, rewriting only the affected week partitions. Rerun if interrupted."""
        incoming = _to_summaries(deliveries)
        affected_weeks = self.videos.partitions_of(incoming)
        self.videos.add(
            _merge_summaries(
                self.videos.read(only=affected_weeks).unionByName(incoming)
            )
        )
        self.totals.add(_aggregate_totals(self.videos.read(only=affected_weeks)))

    def read(self) -> DataFrame:
        """Return the totals. `refreshed` flags weeks with at least one delivery."""
        return self.totals.read().selectExpr(
            "start_date", "category_id", "number_of_videos", "total_views", "refreshed"
        )


def _to_summaries(df: DataFrame) -> DataFrame:
    return steps.with_week(steps.filter_dated_snapshots(df)).selectExpr(
        *_GROUP_COLUMNS,
        "IF(delivery_id IS NULL, 1L, 0L) AS archived_rows",
        "delivery_id AS min_delivery",
        "delivery_id AS max_delivery",
        "views AS min_views",
        "views AS max_views",
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*_GROUP_COLUMNS).agg(
        expr("sum(archived_rows) AS archived_rows"),
        expr("min(min_delivery) AS min_delivery"),
        expr("max(max_delivery) AS max_delivery"),
        expr("min(min_views) AS min_views"),
        expr("max(max_views) AS max_views"),
    )


def _aggregate_totals(summaries: DataFrame) -> DataFrame:
    video_gains = summaries.selectExpr(
        "start_date",
        "category_id",
        "max_views - min_views AS views_gained",
        "min_delivery IS NOT NULL AS delivered",
        "archived_rows + int(delivered) >= 2 OR min_delivery < max_delivery AS seen_twice",
    )
    category_totals = video_gains.groupBy("start_date", "category_id").agg(
        expr("count_if(seen_twice) AS number_of_videos"),
        expr("sum(views_gained) FILTER (WHERE seen_twice) AS total_views"),
        expr("any(delivered) AS refreshed"),
    )
    is_week_refreshed = expr("any(refreshed) OVER (PARTITION BY start_date)")
    return category_totals.withColumn("refreshed", is_week_refreshed).filter(
        "number_of_videos > 0"
    )


def run_refresh_weekly_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize totals from the archive if needed, refresh them from the feed, and return them."""
    weekly_totals = WeeklyTotals(
        spark, output_dir or generate_unique_path(spark, "weekly-totals")
    )
    if not weekly_totals.totals.commits():
        weekly_totals.load(read_snapshots(spark, data_dir))
    weekly_totals.refresh(read_feed(spark, data_dir))
    return weekly_totals.read()
