"""Helpers for building small test corpora and checking results against DuckDB reference queries."""

import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_rows
from trendlens.llm.documents import WORD_PATTERN
from trendlens.llm.tables import get_reference_sql

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key value name size bucket node digest copies count position content kept score ids"
    " spans slot shard pattern sources hub lane payload rank"
).split()


def create_df(
    spark: SparkSession, rows: list, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame of up to three partitions, adding columns that expose name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    extra_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(extra_columns, lit("extra")))


def extract_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def assert_matches_corpus_sql(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "pages"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = connection.sql(get_reference_sql(query_name))
    assert result_df.columns == list(expected.columns)
    assert_same_rows(result_df.collect(), expected.fetchall())
