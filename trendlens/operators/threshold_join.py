"""An equi-join with one inequality condition that avoids a per-key cross product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, pmod, xxhash64

from trendlens.operators.joins import join_null_safe

_BANDS_PER_DOUBLING = 4


def join_at_least(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bound_col: str,
    lane_size: int = 1024,
) -> DataFrame:
    """Join on `keys` where the left `value_col` is at least the right `bound_col`.

    Both columns must be positive. Each key's rows are binned into narrow logarithmic bands, and two
    bands are joined only if their min/max values allow a match. Right bands with more than
    `lane_size` rows are salted, so that the matches for a skewed key are spread across tasks.
    """
    output_cols = [
        *left.columns,
        *(column for column in right.columns if column not in keys),
    ]
    left = left.selectExpr(
        "*", f"floor({_BANDS_PER_DOUBLING} * log2({value_col})) AS _left_band"
    )
    right = right.selectExpr(
        "*", f"floor({_BANDS_PER_DOUBLING} * log2({bound_col})) AS _right_band"
    )
    left_stats = left.groupBy(*keys, "_left_band").agg(
        expr(f"max({value_col}) AS _high")
    )
    right_stats = right.groupBy(*keys, "_right_band").agg(
        expr(f"min({bound_col}) AS _low"),
        expr(f"ceil(count(*) / {lane_size}) AS _lanes"),
    )
    band_pairs = left_stats.join(right_stats, list(keys)).filter("_high >= _low")

    salted_left = (
        join_null_safe(left, band_pairs, [*keys, "_left_band"])
        .filter(f"{value_col} >= _low")
        .withColumn("_lane", expr("explode(sequence(0L, _lanes - 1))"))
    )
    salted_right = (
        join_null_safe(right, band_pairs, [*keys, "_right_band"])
        .filter(f"{bound_col} <= _high")
        .withColumn("_lane", pmod(xxhash64(*right.columns), col("_lanes")))
    )
    joined = salted_left.join(
        salted_right.hint("merge"), [*keys, "_left_band", "_right_band", "_lane"]
    )
    return joined.filter(f"{value_col} >= {bound_col}").selectExpr(*output_cols)
