"""Loads corpus tables, stored as `<name>.parquet` in one data directory, and reference SQL."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents` (doc_id, text, lang, source), `embeddings` (vec_id, embedding) or `pages`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB query that reproduces a job's output from views of the corpus tables."""
    return (files("trendlens.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
