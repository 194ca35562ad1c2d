"""Test the filtered Jaccard join's pairs and connected components against a brute-force search."""

import itertools
import random

import pytest

from tests.llm.support import create_df, random_words
from tests.support import assert_same_rows, rows_of
from trendlens.llm import shared_keys
from trendlens.llm.jaccard import join
from trendlens.llm.jaccard.sets import SimilarityRule
from trendlens.llm.tables import read_table


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_similar_pairs(shingle_sets, threshold_pct):
    for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (
                union_size := len(left) + len(right) - overlap
            ):
                yield a, b, overlap / union_size


def reference_near_duplicates(rows, rule):
    shingle_sets = [shingles(text, rule.words) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for a, b, _ in brute_force_similar_pairs(shingle_sets, rule.percent):
        components[a] |= components[b]
        for member in components[b]:
            components[member] = components[a]
    for (doc_id, _), doc_shingles, component in zip(rows, shingle_sets, components):
        ids = (rows[member][0] for member in component)
        yield doc_id, len(doc_shingles), min(
            (key for key in ids if key is not None), default=None
        )


def generate_near_duplicates(seed):
    """Generate texts by applying small edits to earlier ones, so many pairs lie near any threshold."""
    rng = random.Random(seed)
    shared_suffix = random_words(rng, 30)
    texts = [
        random_words(rng, rng.randint(3, 60)) + shared_suffix * (n % 2)
        for n in range(12)
    ]
    while len(texts) < 300:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 5)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 2)] = random_words(
                rng, rng.randint(0, 2), "ab"
            )
        texts.append(words)
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def collect_components(df):
    return df.select("doc_id", "n_shingles", "component_id").collect()


def test_sample_matches_reference(spark, sample_dir):
    rows = rows_of(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = reference_near_duplicates(rows, SimilarityRule(4, 85))
    assert_same_rows(
        collect_components(join.run_near_duplicates(spark, sample_dir)), expected
    )


def test_transitive_matches_near_threshold_with_small_tiles_and_low_fan_out(
    spark, monkeypatch
):
    monkeypatch.setattr(join, "LANE_SHINGLES", 4000)
    monkeypatch.setattr(shared_keys, "MAX_FAN_OUT", 2)
    rows = generate_near_duplicates(1)
    rule = SimilarityRule(3, 80)
    result_df = join.find_near_duplicates(create_df(spark, rows), rule)
    assert_same_rows(
        collect_components(result_df), reference_near_duplicates(rows, rule)
    )


def test_similar_pairs_of_distinct_texts_match_brute_force(spark):
    rows = generate_near_duplicates(2)
    rule = SimilarityRule(2, 70, orders=6)
    distinct_rows = sorted(
        {text: (doc_id, text) for doc_id, text in reversed(rows)}.values()
    )
    pairs = brute_force_similar_pairs(
        [shingles(text, 2) for _, text in distinct_rows], 70
    )
    expected = [
        (distinct_rows[a][0], distinct_rows[b][0], similarity)
        for a, b, similarity in pairs
    ]
    assert_same_rows(
        join.similar_pairs(create_df(spark, rows), rule).collect(), expected
    )


def test_edge_case_rows_and_inclusive_threshold(spark):
    long_doc_words = random_words(random.Random(3), 250_000)
    numbers = [str(number) for number in range(23)]
    texts = [
        None,
        "",
        " \n",
        " \n",
        "One",
        " oNE\t",
        "É",
        "é",
        "a b",
        "a b",
        "b a",
        "a b c d",
    ]
    texts += [
        "x " * 4,
        "x " * 90,
        "x " * 3,
        " ".join(long_doc_words),
        " ".join(long_doc_words[9000:]),
    ]
    texts += [" ".join(numbers), " ".join(numbers[:20]), " ".join(numbers[4:])]
    rows = [*enumerate(texts), (None, "one"), (None, "alone"), (4, "One"), (4, "b a")]
    rule = SimilarityRule(4, 85)
    actual = collect_components(join.find_near_duplicates(create_df(spark, rows), rule))
    assert_same_rows(actual, reference_near_duplicates(rows, rule))
    assert {(17, 20, 17), (18, 17, 17), (19, 16, 19)} <= set(actual)


def test_empty_input(spark):
    assert join.find_near_duplicates(create_df(spark, [])).collect() == []


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    text = " ".join(random_words(random.Random(4), 50))
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (5, ""),
        (6, None),
    ]
    documents_df = create_df(spark, [*rows, (3, "other")])
    deduplicated_df = join.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert rows_of(deduplicated_df, "doc_id", "text") == [
        rows[1],
        (3, "other"),
        (5, ""),
        (6, None),
    ]


@pytest.mark.parametrize(
    "options", [{"words": 0}, {"percent": 0}, {"percent": 101}, {"orders": 7}]
)
def test_rejects_invalid_similarity_rules(options):
    with pytest.raises(ValueError):
        SimilarityRule(**options)
