"""Data quality checks on the raw data. Review the results before relying on the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, when

from trendlens.functions.parsing import parse_counter, parse_date
from trendlens.sources.snapshots import COUNTER_COLUMNS, SNAPSHOT_COLUMNS
from trendlens.sources.tables import read_categories, read_table


def profile_columns(raw: DataFrame) -> DataFrame:
    """Count null, empty, unparseable and distinct values in each raw snapshot column.

    A single scan computes value counts for all columns, so each distinct value is checked once.
    """
    unpivoted = raw.unpivot([], SNAPSHOT_COLUMNS, "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        expr("count(*) AS times")
    )
    # Zero-count placeholders guarantee an output row per column, even for an empty table.
    placeholders = raw.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(SNAPSHOT_COLUMNS)), lit(None), lit(0)
    )
    column_name = col("column_name")
    is_unparseable = col("value").isNotNull() & (
        when(column_name == "trending_date", parse_date("value").isNull())
        .when(column_name.isin(COUNTER_COLUMNS), parse_counter("value").isNull())
        .otherwise(False)
    )
    return (
        value_counts.union(placeholders)
        .withColumn("unreadable", is_unparseable)
        .groupBy("column_name")
        .agg(
            expr("sum(times) AS row_count"),
            expr("sum(IF(value IS NULL, times, 0)) AS null_count"),
            expr("sum(IF(value = '', times, 0)) AS empty_count"),
            expr("sum(IF(unreadable, times, 0)) AS unreadable_count"),
            expr("count(value) AS distinct_count"),
            expr("bigint(max(length(value))) AS max_length"),
        )
    )


def category_id_audit(snapshots: DataFrame, categories: DataFrame) -> DataFrame:
    """Return usage counts and a `status` for each category id in the snapshots or lookup table.

    Snapshots with a 'missing' or 'unlisted' id have no category name in the weekly report and are
    dropped from the ratio report. Ids in the lookup table are 'unused', 'not_assignable' or 'ok'.
    """
    usage = snapshots.groupBy("category_id").agg(
        expr("count(*) AS snapshots"), expr("count(DISTINCT video_id) AS videos")
    )
    return usage.join(categories, expr("category_id = id"), "full").selectExpr(
        "coalesce(category_id, id) AS category_id",
        "title AS category_name",
        """CASE WHEN category_id IS NULL AND id IS NULL THEN 'missing'
                WHEN id IS NULL THEN 'unlisted'
                WHEN snapshots IS NULL THEN 'unused'
                WHEN NOT assignable THEN 'not_assignable'
                ELSE 'ok' END AS status""",
        "coalesce(snapshots, 0) AS snapshots",
        "coalesce(videos, 0) AS videos",
    )


def run_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ten raw columns of the archive."""
    return profile_columns(read_table(spark, data_dir, "trending_snapshots"))


def run_category_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archive's category ids with the category lookup table."""
    raw = read_table(spark, data_dir, "trending_snapshots")
    return category_id_audit(raw, read_categories(spark, data_dir))
