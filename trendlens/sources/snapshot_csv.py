"""Readers for snapshot exports: CSV files with a header and multiline quoted fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from trendlens.sources.csv_text import Escape, parse_csv
from trendlens.sources.large_csv import COMPRESSED_SUFFIX_PATTERN, split_into_parts
from trendlens.sources.raw_files import source_file_name, build_file_stream_options
from trendlens.sources.snapshots import SNAPSHOT_COLUMNS

# Header columns of the market CSV exports.
EXPORT_HEADER = (
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "uploaded",
    "tags",
    "views",
    "likes",
    "dislikes",
    "replies",
    "picture_url",
    "description",
)

BLOCK_BYTES = 16 * 1024**2
_FILES_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def read_csv_records(
    spark: SparkSession,
    path: str | list[str],
    columns: Sequence[str] = EXPORT_HEADER,
    block_bytes: int = BLOCK_BYTES,
    escape: Escape = Escape.DOUBLED,
) -> DataFrame:
    """Read the CSV files at `path`, returning `file_name` and the given columns as strings.

    Files larger than `block_bytes` are first split into parts of about that size to be parsed in
    parallel. Splitting does not affect the result, as all content goes through `parse_csv`.
    """
    files = spark.read.format("binaryFile").load(path)
    needs_split = expr(
        f"_metadata.file_size > {block_bytes} OR _metadata.file_name RLIKE r'{COMPRESSED_SUFFIX_PATTERN}'"
    )
    parts = files.filter(~needs_split).selectExpr(
        "_metadata.file_path AS file", "content"
    )
    files_to_split = files.filter(needs_split).selectExpr(
        "_metadata.file_path AS file", "length AS size"
    )
    if not files_to_split.isEmpty():
        parts = parts.union(split_into_parts(files_to_split, block_bytes, escape))
    decoded_parts = parts.select(
        source_file_name("file").alias("file_name"), col("content").cast("string")
    )
    return parse_csv(decoded_parts, columns, escape)


def read_snapshot_csv(
    spark: SparkSession,
    path: str | list[str],
    block_bytes: int = BLOCK_BYTES,
    escape: Escape = Escape.DOUBLED,
) -> DataFrame:
    """Read `file_name` and the ten raw snapshot columns by header name, ignoring any others."""
    return read_csv_records(spark, path, SNAPSHOT_COLUMNS, block_bytes, escape)


def parse_snapshot_csv(files: DataFrame) -> DataFrame:
    """Parse exports like `read_snapshot_csv`, from a table with at least file_name and content."""
    return parse_csv(files, SNAPSHOT_COLUMNS)


def stream_export_paths(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the `path` of each file arriving in a folder, without opening the files."""
    reader = spark.readStream.format("binaryFile").schema(_FILES_SCHEMA)
    return (
        reader.options(**build_file_stream_options(files_per_batch))
        .load(folder)
        .select("path")
    )
