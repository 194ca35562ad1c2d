"""Finds the keys of each text, such as hashed shingles, that also occur in other texts.

A corpus has about as many keys as words, too many to shuffle as individual rows. They are packed
into compressed payloads (the `parcel` column) and shuffled twice: first by key to be counted, and
then, if they are shared, by text. A preliminary pass detects hot keys. Those are partitioned by
text rather than by key, so a passage shared by many texts does not cause bucket skew. Routing
never depends on how a task's rows were batched, so any task can be retried safely.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from trendlens.llm.arrays import lengths_to_offsets, find_runs, mix64
from trendlens.llm.batches import slice_batches, list_array, map_batches
from trendlens.llm.scratch import Scratch

_SLICE_BYTES = 4 << 20
_KEYS_PER_BUCKET = 500_000
# Above this many buckets, payloads would be too small to be efficient, so shuffle in several hops.
MAX_FAN_OUT = 16_384
# Node ids are consecutive, so those in a slice differ only in this many low bits.
_NEIGHBOUR_BITS = 11
# A key is hot if it occurs this many times in one slice. The most frequent hot keys are broadcast.
_HOT_KEY_SLICE_THRESHOLD = 4
_MAX_HOT_KEYS = 250_000
_PACKED_BUCKET_SCHEMA = "bucket int, parcel binary"
_KEY_STATS_SCHEMA = (
    "node long, size long, frequent array<struct<key: long, count: long>>"
)


class KeyScheme(ABC):
    """Defines how to extract keys from texts and convert the shared ones to output rows."""

    # Record dtypes. An occurrence must have `key` and `node` fields, and a reply a `node` field.
    occurrence_type: np.dtype
    reply_type: np.dtype
    schema: str

    @abstractmethod
    def occurrences(self, nodes: np.ndarray, texts: pa.Array) -> np.ndarray:
        """Return the key occurrences in the given texts, grouped by text."""

    @abstractmethod
    def replies(
        self, shared: np.ndarray, counts: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Build reply records for shared occurrences. Equal keys have equal counts and owners."""

    @abstractmethod
    def rows(self, replies: np.ndarray) -> pa.Table:
        """Convert all replies for a group of texts to rows matching `schema`."""


def records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(fields, dtype))


def find_shared_keys(
    texts: DataFrame, scheme: KeyScheme, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return each node's key count (`size`) and the scheme's output rows for the shared keys.

    `texts` must be a materialized table with a `text` column and a unique `node` column.
    """
    spark = texts.sparkSession
    texts = texts.select("node", "text")
    key_stats = scratch.store(
        map_batches(
            texts,
            lambda batches: _compute_key_stats(batches, scheme),
            _KEY_STATS_SCHEMA,
        )
    )
    hot_keys = spark.sparkContext.broadcast(_collect_hot_keys(key_stats))
    network = _Network.of(compute_bucket_count(key_stats, "size", _KEYS_PER_BUCKET))

    def get_shuffle_keys(items: np.ndarray) -> np.ndarray:
        return np.where(hot_keys.value.find(items) >= 0, items["node"], items["key"])

    def pack_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, occurrences in _iter_key_occurrences(batches, scheme):
            sources = mix64(occurrences["node"] >> _NEIGHBOUR_BITS)
            yield from network.parcels(
                occurrences, get_shuffle_keys(occurrences), sources
            ).to_batches()

    def build_replies(payloads: pa.Table) -> pa.Table:
        occurrences = _unpack_buckets(payloads, scheme.occurrence_type)
        cold_occurrences = occurrences.compress(hot_keys.value.find(occurrences) < 0)
        key_counts = hot_keys.value, _Tally.of(cold_occurrences, at_least=2)
        replies = np.concatenate(
            [counts.replies(occurrences, scheme) for counts in key_counts]
        )
        return network.parcels(replies, replies["node"], payloads["bucket"][0].as_py())

    def build_rows(payloads: pa.Table) -> pa.Table:
        return scheme.rows(_unpack_buckets(payloads, scheme.reply_type))

    by_key = network.deliver(
        map_batches(texts, pack_occurrences, _PACKED_BUCKET_SCHEMA),
        scheme.occurrence_type,
        get_shuffle_keys,
    )
    packed_replies = by_key.applyInArrow(build_replies, _PACKED_BUCKET_SCHEMA)
    by_node = network.deliver(
        packed_replies, scheme.reply_type, lambda replies: replies["node"]
    )
    rows = by_node.applyInArrow(build_rows, scheme.schema)
    return key_stats.drop("frequent"), scratch.store(rows)


def compute_bucket_count(df: DataFrame, weight: str, weight_per_bucket: int) -> int:
    """Return the bucket count for the target weight, with at least one per shuffle partition."""
    total_weight = df.agg(F.sum(weight)).first()[0] or 0
    return max(_get_shuffle_partitions(df), math.ceil(total_weight / weight_per_bucket))


class _Network(NamedTuple):
    """Multi-hop shuffle. Bucket ids have `hops` digits in base `fan_out`; each hop resolves one."""

    fan_out: int
    hops: int

    @classmethod
    def of(cls, num_buckets: int) -> "_Network":
        hops = max(math.ceil(math.log(num_buckets, MAX_FAN_OUT)), 1)
        return cls(math.ceil(num_buckets ** (1 / hops)), hops)

    def parcels(
        self,
        items: np.ndarray,
        shuffle_keys: np.ndarray,
        sources: np.ndarray | int,
        hop: int = 1,
    ) -> pa.Table:
        modulus = self.fan_out**hop
        num_buckets = self.fan_out**self.hops
        bucket_ids = mix64(shuffle_keys) % modulus
        if modulus < num_buckets:
            bucket_ids += sources % num_buckets // modulus * modulus
        return _pack_buckets(items, bucket_ids.astype(np.min_scalar_type(num_buckets)))

    def deliver(
        self, payloads: DataFrame, dtype: np.dtype, key_func: Callable
    ) -> GroupedData:
        """Route first-hop payloads through the remaining hops and group them by final bucket."""

        def make_router(hop: int) -> Callable[[pa.Table], pa.Table]:
            def route(incoming: pa.Table) -> pa.Table:
                items = _unpack_buckets(incoming, dtype)
                return self.parcels(
                    items, key_func(items), incoming["bucket"][0].as_py(), hop
                )

            return route

        for hop in range(2, self.hops + 1):
            payloads = group_by_bucket(payloads).applyInArrow(
                make_router(hop), _PACKED_BUCKET_SCHEMA
            )
        return group_by_bucket(payloads)


def group_by_bucket(df: DataFrame) -> GroupedData:
    """Group by `bucket`, assigning buckets to partitions in round-robin order.

    Buckets are few and similar in size, so this balances better than hash partitioning.
    """
    return df.repartitionById(_get_shuffle_partitions(df), "bucket").groupBy("bucket")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class _Tally(NamedTuple):
    """Keys shared by multiple nodes, each with its occurrence count and owner (smallest node)."""

    keys: pd.Index
    counts: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, occurrences: np.ndarray, at_least: int) -> "_Tally":
        sorted_keys = np.sort(occurrences["key"])
        starts, counts = find_runs(sorted_keys)
        is_frequent = counts >= at_least
        keys = pd.Index(sorted_keys[starts[is_frequent]])
        indices = keys.get_indexer(occurrences["key"])
        nodes = occurrences["node"][indices >= 0]
        indices = indices[indices >= 0]
        min_nodes = np.full(len(keys), np.iinfo(np.int64).max)
        max_nodes = np.full(len(keys), -1)
        np.minimum.at(min_nodes, indices, nodes)
        np.maximum.at(max_nodes, indices, nodes)
        is_shared = min_nodes < max_nodes
        return cls(
            keys[is_shared], counts[is_frequent][is_shared], min_nodes[is_shared]
        )

    def find(self, occurrences: np.ndarray) -> np.ndarray:
        """Return the index of each occurrence's key, or -1 if it is missing."""
        return self.keys.get_indexer(occurrences["key"])

    def replies(self, occurrences: np.ndarray, scheme: KeyScheme) -> np.ndarray:
        indices = self.find(occurrences)
        matched = indices[indices >= 0]
        return scheme.replies(
            occurrences.compress(indices >= 0),
            self.counts[matched],
            self.owners[matched],
        )


def _iter_key_occurrences(
    batches: Iterator[pa.RecordBatch], scheme: KeyScheme
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        nodes = batch["node"].to_numpy()
        yield nodes, scheme.occurrences(nodes, batch["text"])


def _compute_key_stats(
    batches: Iterator[pa.RecordBatch], scheme: KeyScheme
) -> Iterator[pa.RecordBatch]:
    """Yield each node's key count and the hot keys it owns within its slice."""
    for nodes, occurrences in _iter_key_occurrences(batches, scheme):
        node_index = pd.Index(nodes)
        starts, lengths = find_runs(occurrences["node"])
        sizes = np.zeros_like(nodes)
        sizes[node_index.get_indexer(occurrences["node"][starts])] = lengths
        hot_keys = _Tally.of(occurrences, _HOT_KEY_SLICE_THRESHOLD)
        owner_indices = node_index.get_indexer(hot_keys.owners)
        entries = pa.StructArray.from_arrays(
            [hot_keys.keys.values, hot_keys.counts], ["key", "count"]
        )
        offsets = lengths_to_offsets(np.bincount(owner_indices, minlength=len(nodes)))
        hot_keys_by_node = list_array(entries.take(np.argsort(owner_indices)), offsets)
        yield pa.record_batch(
            {"node": nodes, "size": sizes, "frequent": hot_keys_by_node}
        )


def _collect_hot_keys(key_stats: DataFrame) -> _Tally:
    totals = (
        key_stats.selectExpr("node", "inline(frequent)")
        .groupBy("key")
        .agg(F.sum("count").alias("count"), F.min("node"))
    )
    top_keys = totals.orderBy(desc("count"), "key").limit(_MAX_HOT_KEYS).toArrow()
    keys, counts, owners = (column.to_numpy() for column in top_keys.columns)
    return _Tally(pd.Index(keys), counts, owners)


def _pack_buckets(items: np.ndarray, bucket_ids: np.ndarray) -> pa.Table:
    """Pack records into one compressed payload per bucket.

    Node ids are delta-encoded and record bytes are transposed to improve compression.
    """
    order = np.argsort(bucket_ids, kind="stable")
    items = items.take(order)
    bucket_ids = bucket_ids[order]
    starts, lengths = find_runs(bucket_ids)
    deltas = np.diff(items["node"], prepend=0)
    deltas[starts] = items["node"][starts]
    items["node"] = deltas
    item_bytes = items.view(np.uint8).reshape(len(items), items.itemsize)
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(item_bytes[pos : pos + length].T.tobytes())
        for pos, length in zip(starts, lengths)
    ]
    return pa.table(
        {
            "bucket": bucket_ids[starts].astype(np.int32),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _unpack_buckets(payloads: pa.Table, dtype: np.dtype) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    blocks = [
        np.frombuffer(decompress(payload), np.uint8).reshape(dtype.itemsize, -1)
        for payload in payloads["parcel"].to_pylist()
    ]
    items = np.concatenate(blocks, axis=1).T.copy().view(dtype).ravel()
    lengths = np.array([block.shape[1] for block in blocks])
    prefix_sums = np.cumsum(items["node"])
    base_sums = (prefix_sums - items["node"])[lengths_to_offsets(lengths)[:-1]]
    items["node"] = prefix_sums - np.repeat(base_sums, lengths)
    return items
