"""Operators on date intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, datediff, expr


def merge_spans(
    spans: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Merge overlapping or adjacent spans (`start_date` to `end_date`, inclusive) for each key.

    Returns one row per contiguous date range, with `aggregates` computed over its source spans.
    Each key is processed by a single task, so aggregate duplicate spans first; the number of rows
    per key is then bounded by the date range.
    """
    window = Window.partitionBy(*keys).orderBy("start_date", "end_date")
    prev_max_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_after_gap", datediff("start_date", prev_max_end) > 1)
        .withColumn("_run", count_if("_after_gap").over(window))
        .groupBy(*keys, "_run")
        .agg(
            expr("min(start_date) AS start_date"),
            expr("max(end_date) AS end_date"),
            *aggregates,
        )
        .drop("_run")
    )
