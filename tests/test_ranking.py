"""Test ranking, nesting, joins and intervals against brute force, with half the rows on one key."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import count, expr

from tests.support import assert_same_rows, rows_of, create_isolated_session
from tests.tables import day, create_df
from trendlens.functions.ordering import asc, desc
from trendlens.operators import ranking
from trendlens.operators.counters import compute_counter_growth
from trendlens.operators.intervals import merge_spans
from trendlens.operators.joins import join_null_safe
from trendlens.operators.nesting import RecordList, ValueList, nest, to_document
from trendlens.operators.ranking import (
    first_per_group,
    rank_all,
    top_k,
    top_k_per_group,
    with_tie_bounds,
)
from trendlens.operators.threshold_join import join_at_least

_rng = random.Random(3)
ROWS = [
    (
        _rng.choice(["hot"] * 5 + [None, "", "a", "b", f"g{n}"]),
        _rng.choice([None, 1, 1, 2, n]),
        n,
    )
    for n in range(3000)
]
ORDER = desc("score") + asc("id")


def sort_by_score_desc(rows):
    return sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[2]))


def groups():
    grouped = defaultdict(list)
    for row in sort_by_score_desc(ROWS):
        grouped[row[0]].append(row)
    return grouped


@pytest.fixture(scope="module")
def rows(spark):
    """Return ROWS as a DataFrame with AQE coalescing disabled, so groups span partitions."""
    session = create_isolated_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    return create_df(session, "name score id", ROWS).repartition(5)


@pytest.fixture(params=[0, 500, ranking.LARGE_GROUP_ROWS], ids=["all", "one", "none"])
def large_groups(request, monkeypatch):
    monkeypatch.setattr(ranking, "LARGE_GROUP_ROWS", request.param)


def test_top_k(rows):
    expected = [
        (position, *row) for position, row in enumerate(sort_by_score_desc(ROWS)[:7], 1)
    ]
    assert rows_of(top_k(rows, ORDER, 7)) == expected


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_per_group(rows, k):
    expected = [
        (*row, n) for group in groups().values() for n, row in enumerate(group[:k], 1)
    ]
    assert_same_rows(top_k_per_group(rows, ["name"], ORDER, k).collect(), expected)


def test_first_per_group(rows):
    expected = [group[0] for group in groups().values()]
    assert_same_rows(first_per_group(rows, ["name"], ORDER).collect(), expected)


def test_rank_all_ranks_and_sums_groups_across_partitions(rows, large_groups):
    expected = [
        (*row, position, len(group), sum(member[2] for member in group))
        for group in groups().values()
        for position, row in enumerate(group, 1)
    ]
    assert_same_rows(
        rank_all(rows, ["name"], ORDER, sums={"ids": "id"}).collect(), expected
    )


def test_rank_all_without_groups_and_with_ties(rows):
    ranked_df = with_tie_bounds(rank_all(rows, [], ORDER), ["score"])
    scores = [score for _, score, _ in sort_by_score_desc(ROWS)]
    expected = [
        (
            row_id,
            position,
            scores.index(score) + 1,
            scores.index(score) + scores.count(score),
        )
        for position, (_, score, row_id) in enumerate(sort_by_score_desc(ROWS), 1)
    ]
    assert rows_of(
        ranked_df, "id", "position", "first_position", "last_position"
    ) == sorted(expected)


def test_nested_arrays_are_sorted(rows):
    records = dict(
        nest(rows, ["name"], RecordList("all", ["score", "id"], ORDER)).collect()
    )
    values = dict(nest(rows, ["name"], ValueList("all", "score")).collect())
    for name, group in groups().items():
        assert records[name] == [row[1:] for row in group]
        assert values[name] == sorted(row[1] for row in group if row[1] is not None)


def test_concatenated_pages_match_full_array(rows, large_groups):
    list_spec = RecordList("items", ["score", "id"], ORDER)
    pages_df = nest(rows, ["name"], list_spec, [expr("count(*) AS n")], page_size=100)
    actual, expected = defaultdict(list), groups()
    for page in sorted(pages_df.collect(), key=lambda row: row.page):
        assert 0 < len(page["items"]) <= 100
        assert page.n == len(expected[page.name])
        actual[page.name] += page["items"]
    assert actual == {
        name: [row[1:] for row in group] for name, group in expected.items()
    }


def test_null_values_do_not_create_extra_pages(spark):
    values_df = create_df(
        spark, "k v", [("some", "A"), ("some", None), *[("none", None)] * 3]
    )
    pages_df = nest(values_df, ["k"], ValueList("all", "v"), page_size=1)
    assert rows_of(pages_df) == [("none", 1, ()), ("some", 1, ("A",))]


def test_to_document_returns_empty_array_for_empty_input(rows):
    assert rows_of(to_document(rows.limit(0), RecordList("all", ["id"], ORDER))) == [
        ((),)
    ]


def test_null_join_keys_match_nulls_but_not_empty_strings(spark):
    left_df = create_df(spark, "k x", [(None, 1), ("", 2), ("a", 3)])
    right_df = create_df(spark, "k y", [(None, 10), ("a", 30)])
    expected = [("", 2, None), ("a", 3, 30), (None, 1, 10)]
    assert rows_of(join_null_safe(left_df, right_df, ["k"], "left")) == expected


def test_threshold_join_returns_each_matching_pair_once(spark):
    rng = random.Random(4)
    left, right = (
        [
            (rng.choice(["hot", "hot", f"k{n % 9}"]), int(50 ** rng.random()), n)
            for n in range(200)
        ]
        for _ in range(2)
    )
    input_dfs = create_df(spark, "k value x", left), create_df(
        spark, "k bound y", right
    )
    expected = [
        (*a, *b[1:]) for a in left for b in right if a[0] == b[0] and a[1] >= b[1]
    ]
    joined_df = join_at_least(*input_dfs, ["k"], "value", "bound", lane_size=3)
    assert_same_rows(joined_df.collect(), expected)


def test_counter_growth_requires_at_least_two_rows(spark):
    view_counts = [
        ("a", 100),
        ("a", 400),
        ("a", 250),
        ("b", 9),
        ("c", None),
        ("c", None),
    ]
    view_counts += [("d", 5), ("d", 5), ("e", 7), ("e", None)]
    growth_df = compute_counter_growth(
        create_df(spark, "video views", view_counts), ["video"], "views"
    )
    assert rows_of(growth_df, "video", "views_gained") == [
        ("a", 300),
        ("c", None),
        ("d", 0),
        ("e", 0),
    ]


def test_merges_adjacent_overlapping_and_nested_intervals(spark):
    bounds = [(0, 9), (2, 3), (5, 5), (10, 10), (12, 14), (13, 20), (22, 22)]
    intervals_df = create_df(
        spark,
        "k start_date end_date",
        [("v", day(start), day(end)) for start, end in bounds],
    )
    assert rows_of(merge_spans(intervals_df, ["k"], [count("*")])) == [
        ("v", day(0), day(10), 4),
        ("v", day(12), day(20), 2),
        ("v", day(22), day(22), 1),
    ]
