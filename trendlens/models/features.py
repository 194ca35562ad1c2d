"""Shared feature helpers for tokenization and time-based train/test splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, datediff, lit, lower, regexp_extract_all


def words(*columns: str) -> Column:
    """Tokenize text columns into lowercase words in any Unicode script. Nulls count as empty."""
    text = lower(concat_ws(" ", *columns))
    return regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def with_days_ago(df: DataFrame, date_col: str, reference_col: str) -> DataFrame:
    """Add `days_ago`, the number of days from `date_col` to the latest date in `reference_col`.

    Computing the latest date triggers a full scan, so `df` should be materialized first.
    """
    max_date = df.agg(F.max(reference_col)).first()[0]
    return df.withColumn("days_ago", datediff(lit(max_date), date_col))
