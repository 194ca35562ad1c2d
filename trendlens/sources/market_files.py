"""Restores the other markets' raw files from their tables and reads them as file sources."""

from pyspark.sql import DataFrame, SparkSession

from trendlens.sources.categories import read_market_categories
from trendlens.sources.raw_files import restore_files
from trendlens.sources.snapshot_csv import read_csv_records, read_snapshot_csv
from trendlens.sources.tables import read_table
from trendlens.storage.workspace import create_temp_path


def restore_snapshot_files(spark: SparkSession, data_dir: str) -> str:
    """Restore all CSV exports to a new folder and return its path."""
    folder = create_temp_path(spark, "snapshot-files")
    restore_files(read_table(spark, data_dir, "snapshot_files"), folder)
    return folder


def restore_category_files(spark: SparkSession, data_dir: str) -> str:
    """Restore all category documents to a new folder, as `<market>.json`, and return its path."""
    folder = create_temp_path(spark, "category-files")
    files = read_table(spark, data_dir, "category_files")
    restore_files(
        files.selectExpr("concat(market, '.json') AS file_name", "content"), folder
    )
    return folder


def run_read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from the CSV exports, with all columns."""
    return read_csv_records(spark, restore_snapshot_files(spark, data_dir))


def run_read_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from the CSV exports, with the ten columns used by the reports."""
    return read_snapshot_csv(spark, restore_snapshot_files(spark, data_dir))


def run_read_category_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the categories of every market that has a valid JSON document."""
    return read_market_categories(spark, restore_category_files(spark, data_dir))
