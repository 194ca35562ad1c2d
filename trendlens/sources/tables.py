"""Readers for the five input tables, each stored as `<name>.parquet` in one data folder."""

from pyspark.sql import DataFrame, SparkSession

from trendlens.sources.categories import ITEMS_SCHEMA, flatten_categories
from trendlens.sources.feed import FEED_SCHEMA
from trendlens.sources.snapshots import RAW_SCHEMA, parse_snapshots_bulk

TABLE_SCHEMAS = {
    # The home market's snapshot archive, with all columns as raw strings.
    "trending_snapshots": RAW_SCHEMA,
    # Later snapshots, delivered at least once. Rows with the same delivery_id are duplicates.
    "snapshot_feed": FEED_SCHEMA,
    # The home market's category document.
    "category_list": ITEMS_SCHEMA,
    # Raw CSV exports and raw JSON category documents of other markets, one file per row.
    "snapshot_files": "file_name string, market string, content string",
    "category_files": "market string, content string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as stored, using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive as typed snapshots."""
    return parse_snapshots_bulk(read_table(spark, data_dir, "trending_snapshots"))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored feed as typed snapshots with `delivery_id` and `received_at`."""
    return parse_snapshots_bulk(read_table(spark, data_dir, "snapshot_feed"))


def read_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the home market's categories: position, id, title and assignable."""
    return flatten_categories(read_table(spark, data_dir, "category_list"))
