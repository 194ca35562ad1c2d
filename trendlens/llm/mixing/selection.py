"""Samples and repeats documents so that every source reaches its target.

Documents with the same set of sources form a pattern. A minimum-cost flow over the pattern totals
determines how many words each pattern supplies to each of its sources. A pattern's documents are
then assigned cumulative word offsets in a seeded order, and each source is allocated a contiguous
offset range. Ranges wrap around to repeat documents.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    lit,
    struct,
    xxhash64,
)

from trendlens.llm.documents import select_rows, word_count
from trendlens.llm.mixing.flow import (
    Pattern,
    Source,
    solve_min_cost_flow,
    allocate_targets,
)
from trendlens.llm.scratch import keep
from trendlens.llm.tables import read_table

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_PLAN_SCHEMA = """
    pattern array<string>, pattern_size long, bins long,
    stretches array<struct<source string, source_size long, target double, low long, high long>>
"""


def mix_sources(
    sizes_df: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    max_patterns: int = 200_000,
) -> DataFrame:
    """Compute how many copies of each document to sample for each of its sources.

    `sizes_df` has doc_id, size and a `sources` array. The result has one row per input row and
    source: doc_id, size, source_size, target, taken, source and copies. Targets split `budget`
    times the total size by `weights`, a mapping or a function of the sorted sources; unlisted
    sources get a target of 0. Documents are sampled whole, at most `max_repeats` times across all
    their sources, so a source misses its target by less than one document per pattern, unless the
    targets of overlapping sources exceed their combined capacity.

    Null is a separate source, also used for rows with no sources. Null sizes are treated as 0, and
    such rows are never sampled. Duplicate rows count separately, other columns are ignored, and
    empty input produces empty output. Only pattern totals are collected to the driver; more than
    `max_patterns` patterns raise a ValueError.
    """
    pattern_expr = "IF(size(sources) > 0, array_sort(array_distinct(sources)), array(string(NULL)))"
    columns = [
        "doc_id",
        "bigint(coalesce(size, 0)) AS size",
        f"{pattern_expr} AS pattern",
    ]
    members_df = keep(sizes_df.selectExpr(*columns), "mix-sizes")
    totals = (
        members_df.groupBy("pattern")
        .agg(F.sum("size"), count("*"))
        .take(max_patterns + 1)
    )
    if len(totals) > max_patterns:
        raise ValueError(
            f"the sources form more than max_patterns={max_patterns} patterns"
        )
    totals.sort(key=lambda row: [_source_sort_key(source) for source in row[0]])
    pattern_sizes = {tuple(pattern): size for pattern, size, _ in totals}
    ranges_by_pattern = _build_sampling_plan(
        pattern_sizes, weights, budget, max_repeats
    )
    plan = [
        (pattern, size, math.isqrt(row_count), ranges_by_pattern[tuple(pattern)])
        for pattern, size, row_count in totals
    ]
    plan = broadcast(sizes_df.sparkSession.createDataFrame(plan, _PLAN_SCHEMA))

    offsets_df = _assign_start_offsets(
        members_df.join(plan.select("pattern", "bins"), "pattern"), seed
    )
    # Assign each copy to the offset range that contains its midpoint.
    copies_before = "({} - (start + size div 2) + pattern_size - 1) div pattern_size"
    copies_expr = f"IF(size = 0, 0, {copies_before.format('high')} - {copies_before.format('low')})"
    return (
        offsets_df.join(plan, "pattern")
        .selectExpr("doc_id", "size", "start", "pattern_size", "inline(stretches)")
        .withColumn("copies", expr(copies_expr))
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "copies",
        )
    )


def mix_documents(documents: DataFrame, weights: Weights, **options) -> DataFrame:
    """Resample documents by `source` and word count, returning one full row per sampled copy."""
    key = struct("doc_id", "source", xxhash64("text").alias("version"))
    allocations_df = mix_sources(
        _compute_document_sizes(documents, key), weights, **options
    )
    copies_df = allocations_df.groupBy(col("doc_id").alias("key")).agg(
        F.sum("copies").alias("copies")
    )
    return select_rows(documents, key, copies_df)


def cycling_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign the repeating weights 1, 2, 3 to the sources in order."""
    return {source: index % 3 + 1 for index, source in enumerate(sources)}


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _compute_document_sizes(documents: DataFrame, key: Column) -> DataFrame:
    return documents.select(
        key.alias("doc_id"),
        word_count().alias("size"),
        array("source").alias("sources"),
    )


def _build_sampling_plan(
    pattern_sizes: Mapping[Pattern, int],
    weights: Weights,
    budget: float,
    max_repeats: int,
) -> dict[Pattern, list[tuple]]:
    """Map each pattern to its sources, with their sizes, targets and offset ranges."""
    source_sizes: Counter[Source] = Counter()
    for pattern, size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    if callable(weights):
        weights = weights(sorted(source_sizes, key=_source_sort_key))
    targets = allocate_targets(
        source_sizes, weights, budget * sum(pattern_sizes.values()), max_repeats
    )
    quotas = {source: round(target) for source, target in targets.items()}
    flow = solve_min_cost_flow(pattern_sizes, quotas, max_repeats)

    ranges_by_pattern: dict[Pattern, list[tuple]] = {
        pattern: [] for pattern in pattern_sizes
    }
    for pattern, ranges in ranges_by_pattern.items():
        high = 0
        for source in pattern:
            low = high
            high = high + flow.get((pattern, source), 0)
            ranges.append((source, source_sizes[source], targets[source], low, high))
    return ranges_by_pattern


def _assign_start_offsets(members_df: DataFrame, seed: int) -> DataFrame:
    """Add `start`, the cumulative size of the preceding documents in the pattern's seeded order.

    A pattern with n rows is hashed into about sqrt(n) bins, which limits window partitions to
    about sqrt(n) rows for the running sums both within and across bins.
    """
    hashed_df = members_df.withColumn("draw", xxhash64(lit(seed), "doc_id", "size"))
    binned_df = hashed_df.withColumn("bin", expr("pmod(draw, bins)"))
    pattern_window = Window.partitionBy("pattern").orderBy("bin")
    bins_df = binned_df.groupBy("pattern", "bin").agg(F.sum("size").alias("bin_size"))
    bins_df = bins_df.withColumn(
        "bin_start", F.sum("bin_size").over(pattern_window) - col("bin_size")
    )
    bin_window = Window.partitionBy("pattern", "bin").orderBy("draw", "doc_id", "size")
    running_total = F.sum("size").over(
        bin_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        binned_df.withColumn("so_far", running_total)
        .join(bins_df, ["pattern", "bin"])
        .selectExpr("doc_id", "size", "pattern", "bin_start + so_far - size AS start")
    )


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a corpus-sized mix weighted 1, 2, 3."""
    documents = read_table(spark, data_dir, "documents")
    return mix_sources(
        _compute_document_sizes(documents, col("doc_id")), cycling_weights
    )
