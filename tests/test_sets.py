"""Test the set operators against brute force, using small blocks and slices to hit complex paths."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.support import assert_same_rows
from tests.tables import create_df
from trendlens.operators.cooccurrence import count_pairs, frequent_sets
from trendlens.operators.similarity import similar_pairs, find_similar_sets
from trendlens.operators.vocabulary import build_vocabulary


def random_sets(seed: int) -> dict[str, set[str]]:
    """Generate sets with skewed sizes and item frequencies, including exact and near duplicates."""
    rng = random.Random(seed)

    def sample_items(size):
        return {f"i{int(400 ** rng.random())}" for _ in range(size)}

    sets = [sample_items(rng.choice([1, 2, 3, 8, 12, 30, 90])) for _ in range(90)]
    sets += [{f"i{n}" for n in range(500)}, {""}]
    for original in rng.choices(sets, k=80) + [sets[-2]]:
        drop_rate = rng.choice([0, 0.1, 0.3, 0.5])
        retained_items = {
            item for item in sorted(original) if rng.random() >= drop_rate
        }
        sets.append(retained_items | sample_items(rng.choice([0, 1, 3])))
    return {f"s{index}": items for index, items in enumerate(sets) if items}


def create_members_df(spark, sets):
    return create_df(
        spark, "owner item", [(name, item) for name in sets for item in sets[name]]
    )


def brute_force_pairs(sets, threshold, min_size):
    for a, b in combinations(
        sorted(name for name in sets if len(sets[name]) >= min_size), 2
    ):
        overlap = len(sets[a] & sets[b])
        union_size = len(sets[a] | sets[b])
        if Fraction(overlap, union_size) >= Fraction(str(threshold)):
            yield a, b, len(sets[a]), len(sets[b]), overlap, overlap / union_size


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "min_shared, block_size", [(1, 16), (3, 1000), (3, 200), (4, 8)]
)
def test_pair_counts(spark, min_shared, block_size):
    sets = random_sets(1)
    members_df = create_members_df(spark, sets)
    vocabulary_df = build_vocabulary(members_df, min_shared)
    item_by_id = {row.id: row.item for row in vocabulary_df.collect()}
    pairs = count_pairs(members_df, vocabulary_df, min_shared, block_size).collect()
    counts = Counter(
        pair for items in sets.values() for pair in combinations(sorted(items), 2)
    )
    expected = [(*pair, count) for pair, count in counts.items() if count >= min_shared]
    assert sorted(
        (item_by_id[a], item_by_id[b], count) for a, b, count in pairs
    ) == sorted(expected)


def test_frequent_sets(spark):
    sets, min_support = random_sets(2), 25
    support = Counter(item for items in sets.values() for item in items)
    counts = Counter(
        itemset
        for items in sets.values()
        for size in (2, 3, 4)
        for itemset in combinations(
            sorted(i for i in items if support[i] >= min_support), size
        )
    )
    expected = [
        (items, count) for items, count in counts.items() if count >= min_support
    ]
    assert max(len(items) for items, _ in expected) == 4
    assert_same_rows(
        frequent_sets(create_members_df(spark, sets), min_support, 4).collect(),
        expected,
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "threshold, min_size, piece_size, slice_size",
    [
        (0.5, 10, 32, 512),
        (0.5, 1, 8, 3),
        (0.3, 1, 16, 5),
        (0.6, 5, 4, 2),
        (1, 1, 32, 2),
    ],
)
def test_similar_pairs(spark, threshold, min_size, piece_size, slice_size):
    sets = random_sets(3)
    pairs_df = similar_pairs(
        create_members_df(spark, sets), threshold, min_size, piece_size, slice_size
    )
    assert_same_rows(pairs_df.collect(), brute_force_pairs(sets, threshold, min_size))


@pytest.mark.side_by_side
@pytest.mark.parametrize("slice_size", [1, 32])
def test_find_similar_sets_returns_matches_up_to_limit_per_owner(spark, slice_size):
    sets = random_sets(4)
    common_items = {f"c{n}" for n in range(9)}
    sets |= {f"copy{n}": common_items | {f"own{n}"} for n in range(150)}
    # These sets match each other in pairs but fall below the threshold against the "copy" sets.
    sets |= {
        f"cousin{n}": common_items | {f"x{n // 2}-{m}" for m in range(6)}
        for n in range(6)
    }
    sets |= {"core": common_items}
    similarity_by_pair = {}
    for a, b, *_, similarity in brute_force_pairs(sets, 0.6, 5):
        similarity_by_pair[a, b] = similarity_by_pair[b, a] = similarity

    matches = find_similar_sets(
        create_members_df(spark, sets), 0.6, 5, 5, slice_size=slice_size
    ).collect()
    assert len({(row.owner_a, row.owner_b) for row in matches}) == len(matches)
    assert all(
        similarity_by_pair[row.owner_a, row.owner_b] == row.similarity
        for row in matches
    )
    match_counts = Counter(a for a, _ in similarity_by_pair)
    assert Counter(row.owner_a for row in matches) == {
        a: min(n, 5) for a, n in match_counts.items()
    }
