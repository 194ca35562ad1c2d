"""Spherical k-means on bags of words, for a vocabulary of any size.

Centroids are materialized as a sparse table. Tasks read it from shared storage and a shuffle
aggregates the updated centroids, so the driver collects only one value per cluster per iteration.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unwrap_udt, xxhash64

from trendlens.shipping import ship_library
from trendlens.sources.raw_files import ARROW_SCHEME
from trendlens.storage.workspace import store

# Cap the dimensionality because every task holds all centroids in memory.
_MAX_DIMENSIONS = 1 << 18
# Initialization keeps about four dense vectors per cluster on the driver, so it uses fewer buckets.
_MAX_SEED_DIMENSIONS = 1 << 15
_MAX_ITERATIONS = 10
# Convergence threshold: the maximum cosine distance a centroid may move in one iteration.
_TOLERANCE = 1e-4
# Sentinel `slot` for the total similarity of a cluster's members to its previous centroid.
_TOTAL_SIMILARITY_KEY = -1


def cluster_bags(
    bags_df: DataFrame, num_clusters: int, vocabulary_size: int
) -> DataFrame:
    """Replace each row's non-empty `words` array with a zero-based `cluster` ID.

    The TF-IDF vectors use feature hashing, so no words are dropped regardless of vocabulary size.
    """
    passthrough_cols = [column for column in bags_df.columns if column != "words"]
    num_features = min(max(2 * vocabulary_size, 1 << 10), _MAX_DIMENSIONS)
    full_tf = seed_tf = HashingTF(
        numFeatures=num_features, inputCol="words", outputCol="counts"
    )
    hashed_df = full_tf.transform(bags_df)
    if num_features > _MAX_SEED_DIMENSIONS:
        seed_tf = HashingTF(
            numFeatures=_MAX_SEED_DIMENSIONS, inputCol="words", outputCol="coarse"
        )
        hashed_df = seed_tf.transform(hashed_df)
    counts_df = store(hashed_df.drop("words"), "word-counts")
    if num_clusters < 2 or _all_same_direction(counts_df, seed_tf.getOutputCol()):
        return counts_df.selectExpr(*passthrough_cols, "0L AS cluster")

    seed_df = _add_tfidf_features(counts_df, seed_tf)
    seed_model = KMeans(
        k=num_clusters, distanceMeasure="cosine", maxIter=0, seed=0
    ).fit(seed_df)
    tfidf_df = seed_model.transform(seed_df)
    if seed_tf is not full_tf:
        tfidf_df = _add_tfidf_features(tfidf_df.drop("features"), full_tf)
    normalized_df = Normalizer(inputCol="features", outputCol="direction").transform(
        tfidf_df
    )
    sparse_vector = unwrap_udt("direction")
    sparse_cols = [
        sparse_vector["indices"].alias("slots"),
        sparse_vector["values"].alias("weights"),
    ]
    vectors_df = store(
        normalized_df.select(*passthrough_cols, "prediction", *sparse_cols),
        "word-vectors",
    )

    ship_library(bags_df.sparkSession)
    shape = (num_clusters, num_features)
    assign_partition = partial(
        _assign_clusters,
        files=_fit_centroids(vectors_df, shape).inputFiles(),
        shape=shape,
    )
    schema = vectors_df.selectExpr(*passthrough_cols, "0L AS cluster").schema
    return vectors_df.drop("prediction").mapInArrow(assign_partition, schema)


def _all_same_direction(counts_df: DataFrame, counts_col: str) -> bool:
    """Check whether all vectors have the same direction, which makes k-means fail."""
    normalized_df = Normalizer(inputCol=counts_col, outputCol="direction").transform(
        counts_df
    )
    directions_differ = F.min(xxhash64("direction")) < F.max(xxhash64("direction"))
    return not normalized_df.agg(directions_differ).first()[0]


def _add_tfidf_features(counts_df: DataFrame, hashing_tf: HashingTF) -> DataFrame:
    """Add a TF-IDF `features` column computed from the term counts produced by `hashing_tf`."""
    counts_col = hashing_tf.getOutputCol()
    # Add an empty document so that terms present in every real document get a nonzero IDF.
    empty_doc_df = counts_df.sparkSession.sql(
        "SELECT array_remove(array(''), '') words"
    )
    corpus_df = counts_df.select(counts_col).union(
        hashing_tf.transform(empty_doc_df).select(counts_col)
    )
    return (
        IDF(inputCol=counts_col, outputCol="features")
        .fit(corpus_df)
        .transform(counts_df)
    )


def _fit_centroids(vectors_df: DataFrame, shape: tuple[int, int]) -> DataFrame:
    """Fit centroids as (cluster, slot, weight) rows, starting from the `prediction` assignments."""
    centroids_df, seen_clusters = None, set()
    points_df = vectors_df.select("prediction", "slots", "weights")
    norm_sql = f"sqrt(sum(IF(slot = {_TOTAL_SIMILARITY_KEY}, 0, weight * weight)))"
    centroid_shift = expr(
        f"1 - sum(IF(slot = {_TOTAL_SIMILARITY_KEY}, weight, 0)) / {norm_sql}"
    )
    for _ in range(_MAX_ITERATIONS):
        sum_partition = partial(
            _sum_cluster_vectors,
            files=centroids_df.inputFiles() if seen_clusters else [],
            shape=shape,
        )
        partial_sums_df = points_df.mapInArrow(
            sum_partition, "cluster bigint, slot bigint, weight double"
        )
        sums_df = partial_sums_df.groupBy("cluster", "slot").agg(
            expr("sum(weight) AS weight")
        )
        sums_df = store(sums_df, "centres")
        shifts = dict(sums_df.groupBy("cluster").agg(centroid_shift).collect())
        # Clusters that become empty keep their previous centroid.
        if empty_clusters := seen_clusters - shifts.keys():
            sums_df = store(
                sums_df.union(centroids_df.filter(col("cluster").isin(empty_clusters))),
                "centres",
            )
        centroids_df = sums_df
        seen_clusters = seen_clusters | shifts.keys()
        points_df = points_df.drop("prediction")
        if max(shifts.values()) <= _TOLERANCE:
            break
    return centroids_df


def _sum_cluster_vectors(
    batches: Iterable[pa.RecordBatch], files: list[str], shape: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's vectors by nearest centroid, or by `prediction` if there are none yet."""
    centroids = _read_centroids(files, shape)
    sums = np.zeros(shape)
    total_similarity = np.zeros(shape[0])
    for batch in batches:
        if files:
            assignments, similarity = _find_nearest_centroids(batch, centroids)
            np.add.at(total_similarity, assignments, similarity)
        else:
            assignments = batch["prediction"].to_numpy()
        sizes, indices, weights = _unpack_sparse_vectors(batch)
        np.add.at(sums, (np.repeat(assignments, sizes), indices), weights)
    for cluster in np.flatnonzero(sums.any(axis=1)):
        indices = np.flatnonzero(sums[cluster])
        yield pa.record_batch(
            {
                "cluster": np.full(len(indices) + 1, cluster),
                "slot": np.append(indices, _TOTAL_SIMILARITY_KEY),
                "weight": np.append(sums[cluster, indices], total_similarity[cluster]),
            }
        )


def _assign_clusters(
    batches: Iterable[pa.RecordBatch], files: list[str], shape: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    centroids = _read_centroids(files, shape)
    for batch in batches:
        assignments, _ = _find_nearest_centroids(batch, centroids)
        yield batch.append_column("cluster", pa.array(assignments)).drop_columns(
            ["slots", "weights"]
        )


def _find_nearest_centroids(
    batch: pa.RecordBatch, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid index (lowest on ties) and cosine similarity to it."""
    sizes, indices, weights = _unpack_sparse_vectors(batch)
    offsets = np.cumsum(sizes) - sizes
    similarities = np.array(
        [
            np.add.reduceat(centroid[indices] * weights, offsets)
            for centroid in centroids
        ]
    )
    return similarities.argmax(axis=0), similarities.max(axis=0)


def _unpack_sparse_vectors(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the entry count per vector and the batch's flattened indices and weights."""
    indices, weights = (
        batch[column].flatten().to_numpy() for column in ("slots", "weights")
    )
    return batch["slots"].value_lengths().to_numpy(), indices.astype(np.intp), weights


def _read_centroids(files: list[str], shape: tuple[int, int]) -> np.ndarray:
    """Load centroids as L2-normalized rows, with zeros for clusters that never had members."""
    centroids = np.zeros(shape)
    for uri in files:
        filesystem, path = FileSystem.from_uri(re.sub(*ARROW_SCHEME, uri))
        with filesystem.open_input_file(path) as file:
            for batch in pq.ParquetFile(file).iter_batches(use_threads=False):
                clusters, indices, weights = (
                    column.to_numpy() for column in batch.columns
                )
                is_feature = indices != _TOTAL_SIMILARITY_KEY
                centroids[clusters[is_feature], indices[is_feature]] = weights[
                    is_feature
                ]
    for centroid in centroids:
        centroid /= np.linalg.norm(centroid) or 1
    return centroids
