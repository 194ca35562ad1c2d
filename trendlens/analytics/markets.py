"""Analytics for the other markets, computed directly from their raw exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, substring_index

from trendlens.plans import steps
from trendlens.sources.categories import read_market_categories, with_category_name
from trendlens.sources.market_files import (
    restore_category_files,
    restore_snapshot_files,
)
from trendlens.sources.snapshot_csv import parse_snapshot_csv, read_snapshot_csv
from trendlens.sources.snapshots import parse_snapshots
from trendlens.sources.tables import read_table
from trendlens.storage.json_lines import export_json_lines
from trendlens.storage.workspace import generate_unique_path


def market_weekly_top_category(
    snapshots: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the top category per market and week, with its market-specific name."""
    keys = ["market"]
    totals = steps.compute_weekly_category_totals(
        steps.compute_weekly_gains(snapshots, keys), keys
    )
    return with_category_name(
        steps.get_weekly_top_categories(totals, keys), categories, also_on=keys
    ).selectExpr(
        "market",
        "start_date",
        "category_id",
        "category_name",
        "number_of_videos",
        "total_views",
    )


def publish_market_weeks(
    spark: SparkSession, snapshot_dir: str, category_dir: str, output_dir: str
) -> DataFrame:
    """Publish `market_weekly_top_category` as JSON, in a folder per market, and read it back.

    The exports are named `<market>_videos_<number>.csv` and the category documents
    `<market>.json`. A market whose document is missing or broken has no category names.
    """
    snapshots = parse_snapshots(read_snapshot_csv(spark, snapshot_dir))
    top_categories = market_weekly_top_category(
        snapshots.withColumn("market", substring_index("file_name", "_videos_", 1)),
        read_market_categories(spark, category_dir),
    )
    return export_json_lines(
        top_categories, output_dir, partition_by=["market"], gzip=False
    )


def count_market_category_usage(records: DataFrame, categories: DataFrame) -> DataFrame:
    """Count records per market and category id, adding the market-specific name if available."""
    usage = records.groupBy("market", "category_id").agg(expr("count(*) AS snapshots"))
    return with_category_name(usage, categories, also_on=["market"])


def market_video_overlap(snapshots: DataFrame) -> DataFrame:
    """Count shared videos, and where they trended first, for each overlapping pair of markets.

    Each video is reduced to its first trending day per market, as an offset from its earliest.
    Videos with the same offset pattern are pre-aggregated before markets are paired, and the number
    of pairs per pattern depends only on the number of markets.
    """
    offset_patterns = (
        steps.filter_dated_snapshots(snapshots)
        .groupBy("video_id", "market")
        .agg(expr("unix_date(min(trending_date)) AS day"))
        .groupBy("video_id")
        .agg(
            expr("sort_array(collect_list(struct(market, day))) AS debuts"),
            expr("min(day) AS earliest"),
        )
        .selectExpr(
            "transform(debuts, d -> struct(d.market, d.day - earliest AS day)) AS debuts"
        )
        .groupBy("debuts")
        .agg(expr("count(*) AS videos"))
    )
    # Include self-pairs, which give each market's total video count.
    pairs = (
        offset_patterns.selectExpr("*", "posexplode(debuts) AS (index, a)")
        .selectExpr(
            "videos", "a", "explode(slice(debuts, index + 1, size(debuts))) AS b"
        )
        .groupBy(expr("a.market AS market_a"), expr("b.market AS market_b"))
        .agg(
            expr("sum(videos) AS shared_videos"),
            expr("sum(IF(a.day < b.day, videos, 0)) AS a_first"),
            expr("sum(IF(b.day < a.day, videos, 0)) AS b_first"),
            expr("sum((b.day - a.day) * videos) / sum(videos) AS mean_lag_days"),
        )
    )
    market_video_count = "max(IF(market_a = market_b, shared_videos, NULL))"
    return (
        pairs.selectExpr(
            "*",
            f"{market_video_count} OVER (PARTITION BY market_a) AS videos_a",
            f"{market_video_count} OVER (PARTITION BY market_b) AS videos_b",
        )
        .filter("market_a < market_b")
        .selectExpr(
            "market_a",
            "market_b",
            "shared_videos",
            "shared_videos / (videos_a + videos_b - shared_videos) AS overlap",
            "a_first",
            "b_first",
            "mean_lag_days",
        )
    )


def run_market_weekly_top_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the weekly top category report for each market."""
    return publish_market_weeks(
        spark,
        restore_snapshot_files(spark, data_dir),
        restore_category_files(spark, data_dir),
        output_dir or generate_unique_path(spark, "market-weeks"),
    )


def run_market_category_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count category usage in each market's exports, with names from that market's JSON file."""
    records = parse_snapshot_csv(read_table(spark, data_dir, "snapshot_files"))
    categories = read_market_categories(spark, restore_category_files(spark, data_dir))
    return count_market_category_usage(records, categories)


def run_market_video_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the videos shared between markets and report where they trended first."""
    records = parse_snapshot_csv(read_table(spark, data_dir, "snapshot_files"))
    return market_video_overlap(parse_snapshots(records))
