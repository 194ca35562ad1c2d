"""Test target allocation, min-cost flow (against brute force) and document selection."""

import itertools
import random
from collections import Counter

import pytest

from tests.llm.support import create_df
from tests.support import rows_of
from trendlens.llm.mixing.flow import (
    STEPS_PER_PASS,
    solve_min_cost_flow,
    allocate_targets,
)
from trendlens.llm.mixing.selection import (
    cycling_weights,
    mix_documents,
    mix_sources,
    run_source_mix,
)

SIZED_SCHEMA = "doc_id long, size long, sources array<string>"


def test_redistributes_excess_until_targets_fit_capacity():
    sizes = {"a": 1000, "b": 10, "c": 150, None: 0}
    targets = allocate_targets(sizes, {"a": 1, "b": 2, "c": 1, None: 3}, 1160, 3)
    assert targets == {"a": 680, "b": 30, "c": 450, None: 0}


def compute_shortfall_and_cost(sizes, flow):
    """Return (negated word count, cost) to rank flows by shortfall, then cost. Lower is better."""
    used = Counter()
    for (pattern, _), num_words in flow.items():
        used[pattern] += num_words
    unit_costs = (
        i * STEPS_PER_PASS // sizes[key] for key in used for i in range(used[key])
    )
    return -used.total(), sum(unit_costs)


def is_feasible_flow(sizes, quotas, flow):
    outflow, inflow = Counter(), Counter()
    for (pattern, source), num_words in flow.items():
        outflow[pattern] += num_words
        inflow[source] += num_words
    return inflow <= Counter(quotas) and all(
        outflow[key] <= 2 * sizes[key] for key in sizes
    )


@pytest.mark.parametrize("seed", range(12))
def test_flow_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    patterns = rng.sample([("a", "b"), ("b", "c"), (rng.choice("abc"),)], 3)
    sizes = {pattern: rng.choice([0, 4, 4, 8]) for pattern in patterns}
    quotas = {"a": rng.randint(0, 9), "b": rng.randint(0, 4), "c": rng.randint(0, 6)}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]
    allocations = itertools.product(*(range(quotas[source] + 1) for _, source in arcs))
    flows = (dict(zip(arcs, allocation)) for allocation in allocations)
    optimum = min(
        compute_shortfall_and_cost(sizes, flow)
        for flow in flows
        if is_feasible_flow(sizes, quotas, flow)
    )
    flow = solve_min_cost_flow(sizes, quotas, max_repeats=2)
    assert (
        is_feasible_flow(sizes, quotas, flow)
        and compute_shortfall_and_cost(sizes, flow) == optimum
    )


def test_shared_documents_are_rerouted_rather_than_repeated():
    flow = solve_min_cost_flow({("a", "b"): 100, ("a",): 100}, {"a": 100, "b": 100}, 3)
    assert flow == {(("a",), "a"): 100, (("a", "b"), "b"): 100}


def test_overlapping_sources_reach_targets_regardless_of_partitioning(spark):
    rng = random.Random(2)
    patterns = [
        ["web"],
        ["web"],
        ["web", "news"],
        ["news", "web", "web"],
        ["books", "news"],
    ]
    rows = [
        (doc_id, rng.randint(1, 20), rng.choice(patterns)) for doc_id in range(2000)
    ]
    weights = {"web": 2, "news": 1, "books": 2}
    mixed_df = mix_sources(create_df(spark, rows, SIZED_SCHEMA), weights)
    total_size = sum(size for _, size, _ in rows)
    sampled_sizes, copies = Counter(), Counter()
    for row in mixed_df.collect():
        assert row.target == pytest.approx(total_size * weights[row.source] / 5)
        sampled_sizes[row.source] += row.taken
        copies[row.doc_id] += row.copies
    assert all(
        abs(sampled_sizes[source] - total_size * weights[source] / 5) <= 40
        for source in weights
    )
    assert max(copies.values()) <= 3
    reordered_df = create_df(spark, rows[::-1], SIZED_SCHEMA).repartition(5)
    assert rows_of(mix_sources(reordered_df, weights)) == rows_of(mixed_df)
    assert rows_of(mix_sources(reordered_df, weights, seed=1)) != rows_of(mixed_df)


def test_nulls_duplicates_and_unlisted_sources(spark):
    rows = [
        (1, 5, None),
        (1, 5, []),
        (None, None, ["a"]),
        (2, 30, ["a"]),
        (3, 20, ["unlisted"]),
    ]
    mixed_df = mix_sources(create_df(spark, rows, SIZED_SCHEMA), {None: 1, "a": 1})
    assert rows_of(mixed_df, "doc_id", "size", "source_size", "target", "taken") == [
        (1, 5, 10, 30.0, 15),
        (1, 5, 10, 30.0, 15),
        (2, 30, 30, 30.0, 30),
        (3, 20, 20, 0.0, 0),
        (None, 0, 30, 30.0, 0),
    ]


def test_empty_input_and_max_patterns_limit(spark):
    assert (
        mix_sources(create_df(spark, [], SIZED_SCHEMA), cycling_weights).collect() == []
    )
    with pytest.raises(ValueError, match="max_patterns"):
        mix_sources(
            create_df(spark, [(1, 1, ["a"]), (2, 1, ["b"])], SIZED_SCHEMA),
            {},
            max_patterns=1,
        )


def test_upsampling_preserves_columns_and_full_text(spark):
    rows = [(1, "w " * 200_000, "a"), (2, "w\t" * 100_000, None), (3, None, "a")]
    documents_df = create_df(spark, rows, "doc_id long, text string, source string")
    mixed_df = mix_documents(documents_df, {None: 1})
    assert mixed_df.columns == documents_df.columns
    assert rows_of(mixed_df, "doc_id", "length(text)") == [(2, 200_000)] * 3


def test_sample_sources_are_within_half_a_document_of_targets(spark, sample_dir):
    mixed_rows = sorted(
        run_source_mix(spark, sample_dir).collect(), key=lambda row: row.source
    )
    targets = []
    for _, group in itertools.groupby(mixed_rows, lambda row: row.source):
        rows = list(group)
        targets.append(rows[0].target)
        assert rows[0].source_size == sum(row.size for row in rows)
        deviation = abs(sum(row.taken for row in rows) - rows[0].target)
        assert deviation <= max(row.size for row in rows) / 2 + 1
        assert all(row.taken <= 3 * row.size for row in rows)
    assert sum(targets) == pytest.approx(sum(row.size for row in mixed_rows))
