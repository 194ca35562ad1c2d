"""Deterministic ranking operators that avoid processing a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    count,
    desc,
    expr,
    row_number,
    sort_array,
)

from trendlens.functions.ordering import Order, asc, sort_columns, build_sort_struct
from trendlens.operators.joins import join_null_safe
from trendlens.storage.workspace import checkpoint

# For k up to this threshold, Spark limits each group to k rows before the window shuffle.
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
# Groups above this row count are ranked across tasks. The keys of the largest ones are broadcast.
LARGE_GROUP_ROWS = 200_000
_MAX_LARGE_GROUPS = 100_000


def number_rows(df: DataFrame, order: Order) -> DataFrame:
    """Add a 1-based `position`. The input must be small, e.g. bounded by a limit or date range."""
    sort_struct = build_sort_struct(df, order, df.columns)
    collected = df.agg(sort_array(collect_list(sort_struct)).alias("_all"))
    return collected.selectExpr("posexplode(_all) AS (_index, _row)").selectExpr(
        "_index + 1L AS position", *(f"_row.`{column}`" for column in df.columns)
    )


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top `k` rows with their `position`. Each task emits only its local top `k`."""
    return number_rows(df.orderBy(*sort_columns(order)).limit(k), order)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their `position`.

    Each task keeps only `k` rows per group before the shuffle, so skewed groups add no extra cost.
    Sorting is fastest with the most selective key first.
    """
    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        return rank_all(df, keys, order).filter(f"position <= {k}").drop("group_size")
    ranked = _keep_first(df, keys, order, k)
    return ranked.withColumn("position", expr("bigint(_number)")).drop("_number")


def first_per_group(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return each group's first row with all columns. Handles skew like `top_k_per_group`."""
    return _keep_first(df, keys, order, 1).drop("_number")


def _keep_first(df: DataFrame, keys: Sequence[str], order: Order, k: int) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*sort_columns(order))
    return df.withColumn("_number", row_number().over(window)).filter(f"_number <= {k}")


def rank_all(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    sums: Mapping[str, str] | None = None,
    position: str = "position",
) -> DataFrame:
    """Add each row's `position` within its group, along with the `group_size`.

    `sums` maps extra output names to columns to sum over the whole group. A window would sort each
    group in a single task, so groups are counted first and large ones are range-partitioned
    instead. Either way, each row is shuffled once. The input is checkpointed eagerly.
    """
    sums = sums or {}
    if not keys:
        single_group = df.selectExpr("*", "0 AS _group")
        return _rank_in_range_partitions(
            single_group, ["_group"], order, sums, position
        ).drop("_group")
    df = checkpoint(df)
    group_sizes = df.groupBy(*keys).agg(expr("count(*) AS _rows"))
    group_sizes = group_sizes.filter(f"_rows > {LARGE_GROUP_ROWS}")
    if group_sizes.isEmpty():
        return _rank_in_windows(df, keys, order, sums, position)
    skewed_keys = broadcast(
        group_sizes.orderBy(desc("_rows"), *keys).limit(_MAX_LARGE_GROUPS)
    )
    large_groups, small_groups = (
        join_null_safe(df, skewed_keys, keys, how) for how in ("semi", "anti")
    )
    return _rank_in_windows(small_groups, keys, order, sums, position).union(
        _rank_in_range_partitions(large_groups, keys, order, sums, position)
    )


def _rank_in_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    sums: Mapping[str, str],
    position: str,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*sort_columns(order))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        row_number().over(window).cast("long").alias(position),
        count("*").over(full_window).alias("group_size"),
        *(F.sum(column).over(full_window).alias(name) for name, column in sums.items()),
    )


def _rank_in_range_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    sums: Mapping[str, str],
    position: str,
) -> DataFrame:
    """Rank a bounded number of groups using balanced range partitions that can span groups.

    Offsets come from one summary row per group and partition. There are at most as many summaries
    as groups plus partitions, so they are broadcast. The partitioned data is checkpointed because
    range boundaries are sampled and both reads must see the same partitioning.
    """
    sort_cols = sort_columns(asc(*keys) + list(order))
    partitioned = checkpoint(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
        )
    )
    partition_stats = partitioned.groupBy(*keys, "_slice").agg(
        expr("count(*) AS _rows"),
        expr("min(_row) AS _first_row"),
        *(F.sum(column).alias(name) for name, column in sums.items()),
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_stats.withColumns(
        {
            "_rows_so_far": F.sum("_rows").over(running_window),
            "group_size": F.sum("_rows").over(full_window),
            **{name: F.sum(name).over(full_window) for name in sums},
        }
    )
    return join_null_safe(
        partitioned, broadcast(offsets), [*keys, "_slice"]
    ).selectExpr(
        *df.columns,
        f"(_rows_so_far - _rows) + (_row - _first_row) + 1 AS {position}",
        "group_size",
        *sums,
    )


def with_tie_bounds(ranked: DataFrame, tie_keys: Sequence[str]) -> DataFrame:
    """Add the `first_position` and `last_position` of each group of rows with equal `tie_keys`."""
    bounds = ranked.groupBy(*tie_keys).agg(
        expr("min(position) AS first_position"), expr("max(position) AS last_position")
    )
    return join_null_safe(ranked, bounds, tie_keys)
