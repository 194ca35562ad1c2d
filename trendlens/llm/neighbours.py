"""Exact nearest-neighbour search by inner product, using a block join of quantised vectors.

Every query block is paired with every candidate block. Inner products of int8 codes, with a bound
on the quantisation error, prune nearly all pairs in a tile. The rest are rescored from the
original vectors, and the per-block top-k lists are heap-merged. Since the bound always holds, no
true neighbour is lost. The cost is the product of the two input sizes, spread evenly over tasks.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from trendlens.llm.arrays import concat_ranges, find_runs
from trendlens.llm.batches import list_array, map_batches, to_single_batch
from trendlens.llm.scratch import keep
from trendlens.llm.tables import read_table

_TILE_QUERIES = 256
_TILE_CANDIDATES = 2048
_RECOMPUTED_COMPONENTS = 1 << 20
_MAX_CODE = 127
_TOP_K_ARROW_SCHEMA = pa.schema(
    {
        "query_row": pa.int64(),
        "query_id": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)
_TOP_K_SCHEMA = "query_row long, query_id long, ids array<long>, scores array<double>"


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    block_components: int = 1 << 19,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product: query_id, rank, vec_id and score.

    Both inputs have vec_id and embedding; other columns are ignored. A query is compared with all
    candidates of the same dimension, except those with the same id. Scores are exact in double
    precision, and ties go to the smaller id. Rows are skipped if the id is null or the vector is
    null, empty, zero or has a null or non-finite component. Duplicate rows count separately, and
    the result is empty if either input is. A task holds about `block_components` vector components
    from each side at a time.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, num_query_blocks = _partition_into_blocks(queries, block_components)
    candidates, num_candidate_blocks = _partition_into_blocks(
        candidates, block_components
    )
    block_pairs_df = _replicate_across_blocks(
        queries, "query_block", "candidate_block", num_candidate_blocks
    ).unionByName(
        _replicate_across_blocks(
            candidates, "candidate_block", "query_block", num_query_blocks
        )
    )
    block_top_k_df = block_pairs_df.groupBy(
        "query_block", "candidate_block", "dimensions"
    ).applyInArrow(lambda group: _search_block(group, k), _TOP_K_SCHEMA)
    by_query_df = block_top_k_df.repartition("query_row").sortWithinPartitions(
        "query_row"
    )
    return (
        map_batches(by_query_df, partial(_merge_top_k, k=k), _TOP_K_SCHEMA)
        .selectExpr("query_id", "scores", "posexplode(ids) AS (index, vec_id)")
        .selectExpr("query_id", "index + 1 AS rank", "vec_id", "scores[index] AS score")
    )


def _partition_into_blocks(
    vectors: DataFrame, block_components: int
) -> tuple[DataFrame, int]:
    """Return the valid vectors with row ids and hash-assigned blocks, and the block count."""
    valid_df = vectors.filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    indexed_df = valid_df.selectExpr(
        "monotonically_increasing_id() AS row",
        "bigint(vec_id) AS vec_id",
        "embedding",
        "size(embedding) AS dimensions",
    )
    materialised_df = keep(indexed_df, "vectors")
    num_blocks = math.ceil(
        (materialised_df.agg(F.sum("dimensions")).first()[0] or 1) / block_components
    )
    return (
        materialised_df.withColumn("block", expr(f"pmod(hash(row), {num_blocks})")),
        num_blocks,
    )


def _replicate_across_blocks(
    vectors: DataFrame, block_col: str, other_block_col: str, num_other_blocks: int
) -> DataFrame:
    """Replicate each vector once per block on the other side of the join."""
    return vectors.withColumnRenamed("block", block_col).selectExpr(
        "*",
        f"{block_col == 'query_block'} AS is_query",
        f"explode(sequence(0, {num_other_blocks - 1})) AS {other_block_col}",
    )


@dataclass
class QuantisedVectors:
    """Vectors approximated as `scales` times int8 `codes`, with L2 quantisation `errors`."""

    ids: np.ndarray
    originals: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, originals: np.ndarray) -> "QuantisedVectors":
        originals = originals.astype(np.float64)
        scales = np.abs(originals).max(axis=1) / _MAX_CODE
        scaled = originals / scales[:, None]
        codes = np.rint(scaled)
        norms = np.linalg.norm(scaled, axis=1) * scales
        # The last term allows for float64 rounding error.
        errors = np.linalg.norm(scaled - codes, axis=1) * scales + 1e-9 * norms
        return cls(ids, originals, codes.astype(np.int8), scales, norms, errors)

    def product_bounds(
        self, other: "QuantisedVectors"
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return Cauchy-Schwarz lower and upper bounds on every pairwise inner product."""
        # BLAS has no integer matmul, so use a float type that represents these sums exactly.
        dtype = np.float32 if self.codes.shape[1] * _MAX_CODE**2 < 2**24 else np.float64
        products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        estimates = products * np.outer(self.scales, other.scales)
        error_factors = np.stack([self.norms + self.errors, self.errors], axis=1)
        error_bounds = error_factors @ np.stack([other.errors, other.norms])
        return estimates - error_bounds, estimates + error_bounds


def _iter_quantised_tiles(
    vectors: pa.RecordBatch, tile_size: int
) -> Iterator[QuantisedVectors]:
    for start in range(0, len(vectors), tile_size):
        tile = vectors.slice(start, tile_size)
        originals = tile["embedding"].flatten().to_numpy().reshape(len(tile), -1)
        yield QuantisedVectors.of(tile["vec_id"].to_numpy(), originals)


def _search_block(group: pa.Table, k: int) -> pa.Table:
    """Return the top `k` candidates for each query within one block pair."""
    batch = to_single_batch(group)
    is_query = batch["is_query"].to_numpy(zero_copy_only=False)
    queries = batch.filter(is_query)
    candidate_tiles = list(
        _iter_quantised_tiles(batch.filter(~is_query), _TILE_CANDIDATES)
    )
    results = []
    for tile_index, tile in enumerate(_iter_quantised_tiles(queries, _TILE_QUERIES)):
        query_indices, ids, scores = _search_tiles(tile, candidate_tiles, k)
        starts, _ = find_runs(query_indices)
        offsets = np.append(starts, len(query_indices))
        matched_indices = query_indices[starts]
        query_rows = queries["row"].take(tile_index * _TILE_QUERIES + matched_indices)
        list_columns = [list_array(ids, offsets), list_array(scores, offsets)]
        results.append(
            pa.record_batch(
                [query_rows, tile.ids[matched_indices], *list_columns],
                schema=_TOP_K_ARROW_SCHEMA,
            )
        )
    return pa.Table.from_batches(results, _TOP_K_ARROW_SCHEMA)


def _search_tiles(
    queries: QuantisedVectors, candidate_tiles: list[QuantisedVectors], k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return top-k query indices, candidate ids and scores, sorted by query and descending score."""
    query_indices = np.empty(0, np.int64)
    ids = np.empty(0, np.int64)
    scores = np.empty(0)
    # Pruning thresholds: a lower bound on each query's k-th best score.
    thresholds = np.full(len(queries.ids), -np.inf)
    for tile in candidate_tiles:
        lower, upper = queries.product_bounds(tile)
        is_eligible = queries.ids[:, None] != tile.ids
        if len(tile.ids) >= k and np.isinf(thresholds).any():
            lower[~is_eligible] = -np.inf
            thresholds = np.maximum(thresholds, np.partition(lower, -k, axis=1)[:, -k])
        rows, columns = np.nonzero(is_eligible & (upper >= thresholds[:, None]))
        query_indices = np.append(query_indices, rows)
        ids = np.append(ids, tile.ids[columns])
        scores = np.append(
            scores,
            _compute_inner_products(queries.originals, rows, tile.originals, columns),
        )

        order = np.lexsort((ids, -scores, query_indices))
        starts, counts = find_runs(query_indices[order])
        kth_indices = order[starts[counts >= k] + k - 1]
        thresholds[query_indices[kth_indices]] = scores[kth_indices]
        top_k = order[concat_ranges(starts, np.minimum(counts, k))]
        query_indices = query_indices[top_k]
        ids = ids[top_k]
        scores = scores[top_k]
    return query_indices, ids, scores


def _compute_inner_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute inner products of the given pairs, summing left to right so equal vectors tie."""
    scores = np.empty(len(left_indices))
    chunk_size = max(_RECOMPUTED_COMPONENTS // left.shape[1], 1)
    for start in range(0, len(left_indices), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = np.cumsum(
            left[left_indices[chunk]] * right[right_indices[chunk]], axis=1
        )[:, -1]
    return scores


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's sorted top-k lists into one. A query's rows must be contiguous."""
    input_rows = (row for batch in batches for row in batch.to_pylist())
    merged = (
        _select_top_k(rows, k)
        for _, rows in groupby(input_rows, itemgetter("query_row"))
    )
    while rows := list(islice(merged, 1024)):
        yield pa.RecordBatch.from_pylist(rows, _TOP_K_ARROW_SCHEMA)


def _select_top_k(rows: Iterator[dict], k: int) -> dict:
    top_k: list[tuple[float, int]] = []
    for row in rows:
        ranked = zip((-score for score in row["scores"]), row["ids"])
        top_k = list(islice(heapq.merge(top_k, ranked), k))
    return row | {
        "ids": [vec_id for _, vec_id in top_k],
        "scores": [-score for score, _ in top_k],
    }


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 20 = 0"), embeddings)
