"""Cumulative counters, such as views, which must be differenced rather than summed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def compute_counter_growth(
    df: DataFrame, keys: Sequence[str], counter: str, min_readings: int = 2
) -> DataFrame:
    """Compute a counter's growth for each group with at least `min_readings` rows.

    Returns `readings`, `min_<counter>`, `max_<counter>` and their difference `<counter>_gained`.
    Rows with a null counter count as readings; a group with only nulls has a null gain.
    """
    return (
        df.groupBy(*keys)
        .agg(
            expr("count(*) AS readings"),
            expr(f"min({counter}) AS min_{counter}"),
            expr(f"max({counter}) AS max_{counter}"),
            expr(f"max({counter}) - min({counter}) AS {counter}_gained"),
        )
        .filter(f"readings >= {min_readings}")
    )
