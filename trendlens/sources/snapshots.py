"""Snapshot schemas and parsing. A snapshot is one video's entry on a daily trending chart."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from trendlens.functions.parsing import (
    DATE_FORMAT,
    FIRST_DAY,
    LAST_DAY,
    parse_counter,
    parse_date,
)

SNAPSHOT_TYPES = {
    "video_id": "string",
    "trending_date": "date",
    "title": "string",
    "channel_title": "string",
    "category_id": "string",
    "tags": "string",
    "views": "bigint",
    "likes": "bigint",
    "dislikes": "bigint",
    "description": "string",
}
SNAPSHOT_COLUMNS = list(SNAPSHOT_TYPES)
COUNTER_COLUMNS = ["views", "likes", "dislikes"]

RAW_SCHEMA = ", ".join(f"{column} string" for column in SNAPSHOT_COLUMNS)
TYPED_SCHEMA = ", ".join(
    f"{column} {data_type}" for column, data_type in SNAPSHOT_TYPES.items()
)


def parse_snapshots(raw_df: DataFrame) -> DataFrame:
    """Parse the date and counter columns, if present, preserving all rows and other columns."""
    parse_exprs = {
        "trending_date": parse_date("trending_date"),
        **_counter_parse_exprs(),
    }
    return raw_df.withColumns(
        {name: expr for name, expr in parse_exprs.items() if name in raw_df.columns}
    )


def parse_snapshots_bulk(raw_df: DataFrame) -> DataFrame:
    """Parse full snapshots like `parse_snapshots`: faster for millions of rows, slower for a few.

    Dates are joined to a broadcast lookup table of all 36,525 supported dates instead of being
    parsed row by row. Spark eliminates the join from queries that don't use the date.
    """
    date_lookup = broadcast(_build_date_lookup(raw_df.sparkSession))
    joined = raw_df.join(date_lookup, F.expr("trending_date = _text"), "left")
    typed = joined.withColumns({"trending_date": col("_day"), **_counter_parse_exprs()})
    return typed.drop("_text", "_day")


def _counter_parse_exprs() -> dict[str, Column]:
    return {counter: parse_counter(counter) for counter in COUNTER_COLUMNS}


def _build_date_lookup(spark: SparkSession) -> DataFrame:
    offsets = spark.range(0, (LAST_DAY - FIRST_DAY).days + 1, numPartitions=1)
    days = offsets.selectExpr(f"date_add(DATE '{FIRST_DAY}', int(id)) AS day")
    # Grouping leaves the rows unchanged, but tells the optimizer that the join key is unique.
    join_key = F.expr(f"date_format(day, '{DATE_FORMAT}') AS _text")
    return days.groupBy(join_key).agg(F.expr("min(day) AS _day"))
