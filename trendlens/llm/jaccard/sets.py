"""Shingling, prefix filtering under multiple global orderings, and per-tile pair verification.

If two sets meet the similarity threshold, their prefixes overlap under any global shingle ordering.
Each ordering here puts rare shingles first and uses a different hash to order shingles of similar
frequency. A candidate pair is verified only if its prefixes overlap under every ordering.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from trendlens.llm.arrays import lengths_to_offsets, concat_ranges, find_runs, mix64
from trendlens.llm.batches import (
    flatten_lists,
    list_array,
    to_single_batch,
    split_words,
)
from trendlens.llm.shared_keys import KeyScheme, records

SETS_SCHEMA = """
    node long, size long, shingles array<long>,
    prefixes array<byte>, first_prefix array<long>, centrality double
"""
EDGES_SCHEMA = "a long, b long, similarity double"

# Bit k of a shingle's mask means it is in the prefix for ordering k; this bit flags set membership.
_PRESENT = 0x40
MAX_ORDERS = 6


@dataclass(frozen=True)
class SimilarityRule(KeyScheme):
    """Matches texts whose `words`-word shingle sets have at least `percent`% Jaccard similarity."""

    words: int = 5
    percent: int = 80
    orders: int = 3

    occurrence_type = np.dtype([("key", "i8"), ("node", "i8")])
    reply_type = np.dtype([("key", "i8"), ("node", "i8"), ("commonness", "i1")])
    schema = "node long, shingles array<long>, commonness array<byte>"

    def __post_init__(self):
        if (
            self.words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.orders <= MAX_ORDERS
        ):
            raise ValueError(
                f"{self} needs words >= 1, percent 1-100 and orders 1-{MAX_ORDERS}"
            )

    def occurrences(self, nodes: np.ndarray, texts: pa.Array) -> np.ndarray:
        """Return each text's distinct shingles as 64-bit hashes. A short text forms one shingle."""
        words, indices, offsets = split_words(pc.ascii_lower(texts))
        word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words)
        )
        # Zero-pad each text so that shingles do not cross document boundaries.
        padded = np.insert(hashes[indices], np.repeat(offsets[1:], self.words), 0)
        ngram_hashes = np.zeros(len(padded) - self.words + 1, np.uint64)
        for position, factor in enumerate(mix64(np.arange(1, self.words + 1)) | 1):
            ngram_hashes += padded[position : position + len(ngram_hashes)] * factor

        lengths = np.diff(offsets)
        counts = np.maximum(lengths - self.words + 1, np.minimum(lengths, 1))
        keys = ngram_hashes[
            concat_ranges(offsets[:-1] + self.words * np.arange(len(nodes)), counts)
        ]
        for node_keys in np.split(keys, lengths_to_offsets(counts)[1:-1]):
            node_keys.sort()
        node_ids = np.repeat(nodes, counts)
        run_starts, _ = find_runs(keys, node_ids)
        return records(
            self.occurrence_type, keys.view(np.int64)[run_starts], node_ids[run_starts]
        )

    def replies(
        self, shared: np.ndarray, counts: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        return records(self.reply_type, shared["key"], shared["node"], np.log2(counts))

    def rows(self, replies: np.ndarray) -> pa.Table:
        replies = replies.take(np.argsort(replies["node"]))
        starts, lengths = find_runs(replies["node"])
        offsets = lengths_to_offsets(lengths)
        return pa.table(
            {
                "node": replies["node"][starts],
                "shingles": list_array(replies["key"], offsets),
                "commonness": list_array(replies["commonness"], offsets),
            }
        )

    def with_prefixes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Add prefix masks to sets that list only shared shingles, enough to reach the threshold.

        Unshared shingles sort first in every ordering, so they count toward each prefix's length.
        """
        for batch in batches:
            shingles, offsets = flatten_lists(batch["shingles"])
            log_freqs, _ = flatten_lists(batch["commonness"])
            sizes = batch["size"].to_numpy()
            slack = np.diff(offsets) + (-self.percent * sizes) // 100
            spans = [slice(start, end) for start, end in zip(offsets, offsets[1:])]
            masks = [
                self._marks(shingles[s], log_freqs[s], n) for s, n in zip(spans, slack)
            ]
            first_prefixes = [
                shingles[span][mask & 1 == 1] for span, mask in zip(spans, masks)
            ]
            new_cols = {
                "prefixes": pa.array(masks, pa.list_(pa.int8())),
                "first_prefix": pa.array(first_prefixes, pa.list_(pa.int64())),
                "centrality": np.array([log_freqs[span].sum() for span in spans])
                / sizes,
            }
            yield pa.record_batch(
                {c: batch[c] for c in ("node", "size", "shingles")} | new_cols
            )

    def _marks(
        self, shingles: np.ndarray, log_freqs: np.ndarray, slack: int
    ) -> np.ndarray:
        """Return each shingle's bitmask of orderings in which at most `slack` others precede it."""
        orderings = np.arange(self.orders)[:, None]
        sort_keys = log_freqs.astype(np.uint64) << 58 | mix64(shingles + orderings) >> 6
        cutoffs = np.partition(sort_keys, slack, axis=1)[:, slack, None]
        return ((sort_keys <= cutoffs) << orderings).sum(axis=0).astype(np.int8)

    def links(self, tile: pa.Table, spanning: bool) -> pa.Table:
        """Return the similarity edges from a tile's probe sets to its non-probe sets.

        With `spanning`, return only enough edges to preserve connectivity. Sets flagged as `joined`
        are treated as already connected.
        """
        batch = to_single_batch(tile)
        nodes = batch["node"].to_numpy()
        sizes = batch["size"].to_numpy()
        is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
        groups = np.where(batch["joined"].to_numpy(zero_copy_only=False), -1, nodes)
        masks, offsets = flatten_lists(batch["prefixes"])
        lengths = np.diff(offsets)
        shingles = batch["shingles"].flatten().dictionary_encode().indices.to_numpy()
        prefix_indices = np.flatnonzero(masks)
        prefix_shingles = shingles[prefix_indices]
        prefix_masks = masks[prefix_indices]
        prefix_starts = np.searchsorted(prefix_indices, offsets[:-1])

        edges = [(nodes[:0], nodes[:0], np.empty(0))]
        probe_masks = np.zeros(len(shingles), np.int8)
        for probe in np.flatnonzero(is_probe):
            probe_span = slice(offsets[probe], offsets[probe + 1])
            probe_masks[shingles[probe_span]] = masks[probe_span] | _PRESENT
            prefix_hits = np.bitwise_or.reduceat(
                probe_masks[prefix_shingles] & prefix_masks, prefix_starts
            )
            size_sums = sizes + sizes[probe]
            length_ok = self._enough(np.minimum(lengths, lengths[probe]), size_sums)
            eligible = ~is_probe & (groups != groups[probe])
            targets = np.flatnonzero(
                (prefix_hits == 2**self.orders - 1) & length_ok & eligible
            )
            if len(targets):
                hits = (
                    probe_masks[
                        shingles[concat_ranges(offsets[targets], lengths[targets])]
                    ]
                    != 0
                )
                overlap = np.add.reduceat(
                    hits, lengths_to_offsets(lengths[targets])[:-1], dtype=np.int64
                )
                matches = np.flatnonzero(self._enough(overlap, size_sums[targets]))
                if spanning:
                    group_ids, first_idx = np.unique(
                        groups[targets[matches]], return_index=True
                    )
                    groups[np.isin(groups, group_ids)] = groups[probe]
                    matches = matches[first_idx]
                targets = targets[matches]
                overlap = overlap[matches]
                similarity = overlap / (size_sums[targets] - overlap)
                edges.append(
                    (np.full(len(targets), nodes[probe]), nodes[targets], similarity)
                )
            probe_masks[shingles[probe_span]] = 0
        return pa.table(
            list(map(np.concatenate, zip(*edges))), names=["a", "b", "similarity"]
        )

    def _enough(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (size_sums - overlap)
