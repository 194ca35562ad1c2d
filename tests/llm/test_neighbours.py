"""Test that the quantised block join exactly matches brute-force nearest neighbour search."""

import math

import numpy as np
import pytest

from tests.llm.support import assert_matches_corpus_sql, create_df
from tests.support import assert_same_rows, rows_of
from trendlens.llm.neighbours import (
    QuantisedVectors,
    nearest_neighbours,
    run_nearest_neighbours,
)

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def test_sample_matches_sql(spark, sample_dir):
    result_df = run_nearest_neighbours(spark, sample_dir)
    assert_matches_corpus_sql(result_df, "nearest_neighbours", sample_dir)


@pytest.mark.parametrize("dimensions", [1, 64, 2000])
def test_dot_product_bounds_hold_and_are_tight(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(80, dimensions)) * 10.0 ** rng.integers(
        -30, 30, size=(80, 1)
    )
    quantised = QuantisedVectors.of(np.arange(80), vectors)
    lower, upper = quantised.product_bounds(quantised)
    dot_products = vectors @ vectors.T
    assert (lower <= dot_products).all() and (dot_products <= upper).all()
    assert (upper - lower < 0.05 * np.outer(quantised.norms, quantised.norms)).all()


@pytest.mark.parametrize("block_components", [4000, 1 << 19])
def test_multiple_blocks_or_tiles_with_ties_and_varying_norms(spark, block_components):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(4500, 8)) * rng.lognormal(size=(4500, 1))).astype(
        np.float32
    )
    vectors[::3] = 9 * vectors[0]
    vectors_df = create_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id % 8 = 0"), vectors_df, 5, block_components
    )
    expected = []
    for query_id in range(0, 4500, 8):
        scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[:, -1]
        top_ids = [
            int(vec_id)
            for vec_id in np.argsort(-scores, stable=True)[:6]
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_ids[:5], start=1)
        ]
    assert_same_rows(result_df.collect(), expected)


def test_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [-2.0, 1.0]),
        (3, [1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = create_df(
        spark, [*rows, *enumerate(invalid_vectors, start=10)], VECTORS_SCHEMA
    )
    assert rows_of(nearest_neighbours(vectors_df, vectors_df)) == [
        (1, 1, 2, -2.0),
        (1, 2, 2, -2.0),
        (2, 1, 1, -2.0),
        (2, 1, 1, -2.0),
    ]


def test_empty_input_on_either_side(spark):
    vectors_df = create_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    assert nearest_neighbours(vectors_df, empty_df).collect() == []
    assert nearest_neighbours(empty_df, vectors_df).collect() == []
