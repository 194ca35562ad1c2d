"""Streaming snapshot feed: Parquet files arriving in a folder, with at-least-once delivery."""

from pyspark.sql import DataFrame, SparkSession

from trendlens.sources.raw_files import build_file_stream_options
from trendlens.sources.snapshots import RAW_SCHEMA

FEED_SCHEMA = f"delivery_id bigint, received_at timestamp, {RAW_SCHEMA}"


def read_feed_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read raw feed deliveries from a folder as a streaming DataFrame."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    return reader.options(**build_file_stream_options(files_per_batch)).parquet(folder)
