"""Exact co-occurrence counts and frequent itemset mining."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from trendlens.operators.joins import join_null_safe
from trendlens.operators.vocabulary import compute_set_sizes
from trendlens.storage.workspace import store


def count_pairs(
    members: DataFrame, vocabulary: DataFrame, min_support: int, block_size: int = 256
) -> DataFrame:
    """Count co-occurrences of item id pairs `a` < `b` that appear in at least `min_support` sets.

    Only items in `vocabulary` are paired, so it should exclude items too rare to qualify.
    No row holds much more than `block_size` items. Larger sets are handled in two ways:

    * The `min_support` - 1 largest skip pair generation. A qualifying pair must also occur in
      another set, so they are only used as a lookup for pairs found elsewhere. This makes the cost
      of a single outlier set linear rather than quadratic in its size.
    * The rest are split into blocks, and the block pairs are distributed across the cluster.
    """
    encoded = members.join(vocabulary, "item").selectExpr("owner", "id")
    large_sets = compute_set_sizes(members).filter(f"size > {block_size}")
    largest = [
        row.owner for row in large_sets.orderBy(desc("size"), "owner").take(min_support)
    ]
    is_lookup_set = col("owner").isin(largest[: min_support - 1])

    to_pair = encoded.filter(~is_lookup_set)
    if len(largest) < min_support:
        pairs = _generate_pairs_from_arrays(to_pair)
    else:
        with_sizes = join_null_safe(
            to_pair, store(large_sets, "long-sets"), ["owner"], "left"
        )
        pairs = _generate_pairs_from_arrays(with_sizes.filter("size IS NULL")).union(
            _generate_pairs_from_blocks(
                with_sizes.filter("size IS NOT NULL"), block_size
            )
        )
    counts = pairs.groupBy("a", "b").agg(expr("count(*) AS shared"))
    if largest:
        counts = _add_lookup_counts(counts, encoded.filter(is_lookup_set))
    return counts.filter(f"shared >= {min_support}")


def _generate_pairs_from_arrays(encoded: DataFrame) -> DataFrame:
    return (
        encoded.groupBy("owner")
        .agg(expr("sort_array(collect_list(id)) AS ids"))
        .selectExpr("ids", "posexplode(ids) AS (index, a)")
        .selectExpr("a", "explode(slice(ids, index + 2, size(ids))) AS b")
    )


def _generate_pairs_from_blocks(with_sizes: DataFrame, block_size: int) -> DataFrame:
    blocks = (
        with_sizes.selectExpr("owner", "id", f"ceil(size / {block_size}) AS blocks")
        .groupBy("owner", "blocks", expr("pmod(xxhash64(id), blocks) AS block"))
        .agg(expr("collect_list(id) AS ids"))
    )
    low_blocks = blocks.selectExpr(
        "owner",
        "block AS low",
        "explode(sequence(block, blocks - 1)) AS high",
        "ids AS low_ids",
    )
    high_blocks = blocks.selectExpr(
        "owner",
        "explode(sequence(0L, block)) AS low",
        "block AS high",
        "ids AS high_ids",
    )
    # A shuffle join distributes the block pairs evenly; a broadcast join wouldn't repartition them.
    return (
        low_blocks.join(high_blocks.hint("merge"), ["owner", "low", "high"])
        .selectExpr("low < high AS across", "high_ids", "explode(low_ids) AS x")
        .selectExpr("across", "x", "explode(high_ids) AS y")
        .filter("across OR x < y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
    )


def _add_lookup_counts(counts: DataFrame, encoded: DataFrame) -> DataFrame:
    owners_by_item = encoded.groupBy("id").agg(expr("collect_list(owner) AS holders"))
    for side in ("a", "b"):
        lookup = owners_by_item.selectExpr(
            f"id AS {side}", f"holders AS holders_{side}"
        )
        counts = join_null_safe(counts, lookup, [side], "left")
    overlap_sql = "coalesce(array_size(array_intersect(holders_a, holders_b)), 0)"
    return counts.selectExpr("a", "b", f"shared + {overlap_sql} AS shared")


def frequent_sets(members: DataFrame, min_support: int, max_size: int) -> DataFrame:
    """Find all sorted itemsets (`items`) of size 2 to `max_size` in at least `min_support` sets.

    The search is level-wise and extends an itemset only with items that are frequent together
    with its prefix. Unlike FP-growth it stops at `max_size`, so many duplicates of one large set
    don't generate all of its subsets. If `min_support` is a fixed fraction of the set count, the
    number of frequent items, and therefore the row size, doesn't grow with the data.
    """
    frequent_items = members.groupBy("item").count().filter(f"count >= {min_support}")
    baskets = store(
        members.join(store(frequent_items, "frequent-items"), "item", "left_semi")
        .groupBy("owner")
        .agg(expr("sort_array(collect_list(item)) AS rest"))
        .filter("size(rest) > 1")
        .groupBy("rest")
        .agg(expr("count(*) AS owners")),
        "baskets",
    )
    # Each row represents `owners` sets that contain `prefix` followed by the items in `rest`.
    projected = baskets.selectExpr("slice(rest, 1, 0) AS prefix", "rest", "owners")
    levels = []
    for _ in range(2, max_size + 1):
        extended = projected.selectExpr(
            "*",
            "posexplode(slice(rest, 1, greatest(size(rest) - 1, 0))) AS (index, item)",
        ).selectExpr(
            "array_append(prefix, item) AS prefix",
            "slice(rest, index + 2, size(rest)) AS rest",
            "owners",
        )
        itemsets = store(
            extended.selectExpr("prefix", "explode(rest) AS item", "owners")
            .groupBy("prefix", "item")
            .agg(expr("sum(owners) AS owners"))
            .filter(f"owners >= {min_support}"),
            "frequent-sets",
        )
        levels.append(
            itemsets.selectExpr("array_append(prefix, item) AS items", "owners")
        )
        extensions = itemsets.groupBy("prefix").agg(
            expr("collect_list(item) AS endings")
        )
        projected = join_null_safe(extended, extensions, ["prefix"]).selectExpr(
            "prefix", "array_intersect(rest, endings) AS rest", "owners"
        )
    return reduce(DataFrame.union, levels)
