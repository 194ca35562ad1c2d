"""Uses minimizers to group the passages that must be indexed together.

A window's anchor is its minimizer: the smallest hash of its fixed-length substrings. Identical
windows have the same anchor, so a window whose anchor occurs in no other chunk cannot be a
duplicate. Partitioning the remaining windows by the chunk that owns their anchor co-locates
identical windows. Adjacent windows usually share an owner, so they are shuffled as whole passages.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from trendlens.llm.arrays import find_runs
from trendlens.llm.batches import flatten_bytes
from trendlens.llm.shared_keys import KeyScheme, records

# Substrings are hashed this many bytes at a time, so this is also their minimum length.
HASHED_BYTES = 8
# 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Hash this many positions at a time so the hashes fit in the CPU cache.
_CHUNK_SIZE = 1 << 14


@dataclass(frozen=True)
class Anchors(KeyScheme):
    """Key scheme of `length`-byte minimizers. Each chunk must have between 1 and 65,535 windows."""

    window: int
    length: int

    occurrence_type = np.dtype(
        [("key", "i8"), ("node", "i8"), ("start", "u2"), ("windows", "u2")]
    )
    reply_type = np.dtype(
        [("owner", "i8"), ("node", "i8"), ("start", "u2"), ("windows", "u2")]
    )
    schema = "owner long, node long, start int, bytes int"

    def occurrences(self, nodes: np.ndarray, texts: pa.Array) -> np.ndarray:
        """Return a record for each run of consecutive windows with the same anchor."""
        data, offsets = flatten_bytes(texts)
        limits = offsets[1:] - self.window + 1
        is_chunk_start = np.zeros(len(data), dtype=bool)
        is_chunk_start[offsets[:-1]] = True
        starts, keys = [], []
        for begin in range(0, limits[-1], _CHUNK_SIZE):
            anchors = self._of_windows(
                data[begin : begin + _CHUNK_SIZE + self.window - 1]
            )
            is_new_anchor = np.append(True, anchors[1:] != anchors[:-1])
            positions = np.flatnonzero(
                is_new_anchor | is_chunk_start[begin : begin + len(anchors)]
            )
            starts.append(begin + positions)
            keys.append(anchors[positions])
        starts = np.concatenate(starts)
        keys = np.concatenate(keys).view(np.int64)

        chunk_indices = np.cumsum(is_chunk_start[starts]) - 1
        run_lengths = (
            np.minimum(np.append(starts[1:], limits[-1]), limits[chunk_indices])
            - starts
        )
        starts -= offsets[chunk_indices]
        runs = records(
            self.occurrence_type, keys, nodes[chunk_indices], starts, run_lengths
        )
        return runs.compress(run_lengths > 0)

    def _of_windows(self, data: np.ndarray) -> np.ndarray:
        words = np.ndarray(
            len(data) - HASHED_BYTES + 1, "<u8", data, strides=(1,)
        ).copy()
        hashes = np.zeros(len(data) - self.length + 1, np.uint64)
        last_offset = self.length - HASHED_BYTES
        for offset in (*range(0, last_offset, HASHED_BYTES), last_offset):
            hashes ^= hashes >> 32
            hashes ^= words[offset : offset + len(hashes)]
            hashes *= _MULTIPLIER
        width = 1
        target_width = self.window - self.length + 1
        while step := min(width, target_width - width):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        return hashes

    def replies(
        self, shared: np.ndarray, counts: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        return records(
            self.reply_type, owners, shared["node"], shared["start"], shared["windows"]
        )

    def rows(self, replies: np.ndarray) -> pa.Table:
        """Return the passages per chunk and owner, merging overlapping or adjacent byte ranges."""
        replies = replies.take(
            np.lexsort((replies["start"], replies["owner"], replies["node"]))
        )
        starts = replies["start"].astype(np.int32)
        ends = starts + replies["windows"] + self.window - 1
        segment_ids = np.cumsum(np.append(True, starts[1:] > ends[:-1]))
        first_indices, counts = find_runs(
            replies["node"], replies["owner"], segment_ids
        )
        return pa.table(
            {
                "owner": replies["owner"][first_indices],
                "node": replies["node"][first_indices],
                "start": starts[first_indices],
                "bytes": ends[first_indices + counts - 1] - starts[first_indices],
            }
        )
