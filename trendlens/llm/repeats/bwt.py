"""Finds repeated substrings by merging the Burrows-Wheeler transforms (BWTs) of small shards.

Rotations are only sorted within a shard. The transforms are merged by refining an interleave (Holt
and McMillan, 2014): each pass orders the rows of all shards by a longer prefix. The pass in which
two adjacent rows first differ gives the length of their longest common prefix, or LCP (Egidi and
Manzini, 2017).
"""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from trendlens.llm.arrays import lengths_to_offsets

# Sized so that three ranks and a position within a shard fit into one 64-bit sort key.
SHARD_BYTES = 1 << 16
NO_WINDOW = np.iinfo(np.int32).max


class BurrowsWheelerTransform(NamedTuple):
    """The start offset and preceding byte of each rotation of a shard, in sorted order."""

    starts: np.ndarray
    preceding: np.ndarray


def transform(shard: np.ndarray, depth: int) -> BurrowsWheelerTransform:
    """Sort a shard's rotations by at least their first `depth` bytes, using prefix tripling."""
    positions = np.arange(len(shard), dtype=np.uint64)
    ranks, prefix_len = shard.astype(np.uint64), 1
    while True:
        keys = (
            ranks << 48
            | np.roll(ranks, -prefix_len) << 32
            | np.roll(ranks, -2 * prefix_len) << 16
        )
        keys = np.sort(keys | positions)
        starts = (keys & 0xFFFF).astype(np.intp)
        prefix_len = 3 * prefix_len
        if prefix_len >= depth:
            return BurrowsWheelerTransform(starts, shard[starts - 1])
        keys >>= 16
        ranks[starts] = lengths_to_offsets(keys[1:] != keys[:-1])


def merge(
    transforms: Sequence[BurrowsWheelerTransform], depth: int, stride: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Merge transforms without their source texts. Rows are numbered consecutively across them.

    Returns the row indices sorted by their first `depth` bytes, and each row's LCP length with the
    previous row. Each pass consumes `stride` bytes, so a length below `depth` is rounded down to a
    multiple of the stride. The stride's bytes and a row index must fit into 8 bytes together.
    """
    preceding = np.concatenate([bwt.preceding for bwt in transforms])
    size = len(preceding)
    # LF mapping: the row of the rotation that starts one byte earlier in the same shard.
    lf_mapping = np.empty(size, np.intp)
    for bwt, offset in zip(
        transforms, lengths_to_offsets([len(bwt.starts) for bwt in transforms])
    ):
        order = np.argsort(bwt.preceding, kind="stable")
        lf_mapping[offset + order] = np.arange(offset, offset + len(order))

    @cache
    def apply_lf_mapping(length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's preceding bytes in a key's high bits, and the row starting with them."""
        keys = np.zeros(size, np.uint64)
        mapped_rows = np.arange(size)
        for _ in range(length):
            keys = keys >> 8 | preceding.take(mapped_rows).astype(np.uint64) << 56
            mapped_rows = lf_mapping.take(mapped_rows)
        return keys, mapped_rows

    position_bits = 64 - 8 * stride
    rows = np.arange(size)
    positions = np.arange(size, dtype=np.uint64)
    is_block_start = rows == 0
    lcp = np.zeros(size, np.uint16)
    for prefix_len in range(0, depth, stride):
        length = min(stride, depth - prefix_len)
        keys, mapped_rows = apply_lf_mapping(length)
        keys = keys.take(rows) | positions
        keys.sort()
        permutation = (keys & (1 << position_bits) - 1).view(np.intp)
        # Split adjacent rows on their leading bytes in the first pass, then on their source blocks.
        blocks = (
            np.cumsum(is_block_start, dtype=np.int32).take(permutation)
            if prefix_len
            else keys >> position_bits
        )
        rows = mapped_rows.take(rows).take(permutation)
        is_block_start[1:] |= blocks[1:] != blocks[:-1]
        lcp += ~is_block_start * np.uint16(length)
    return rows, lcp


def find_repeated_windows(
    text: np.ndarray, doc_ranks: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of positions whose `window` bytes also occur at a lower document rank.

    Positions ranked NO_WINDOW are ignored. The last `window` - 1 positions must have that rank.
    """
    shard_step = SHARD_BYTES - window + 1
    offsets = range(0, len(text) - window + 1, shard_step)
    transforms = [
        transform(text[offset : offset + SHARD_BYTES], window) for offset in offsets
    ]
    rows, lcp = merge(transforms, window, (64 - (2 * len(text)).bit_length()) // 8)

    # Map rotations that wrap around their shard to the last position, which is always ignored.
    positions = np.concatenate(
        [
            np.where(bwt.starts < shard_step, offset + bwt.starts, len(text) - 1)
            for bwt, offset in zip(transforms, offsets)
        ]
    )[rows]
    row_ranks = doc_ranks[positions]
    interval_starts = np.flatnonzero(lcp < window)
    min_ranks = np.minimum.reduceat(row_ranks, interval_starts)
    in_later_doc = row_ranks > np.repeat(
        min_ranks, np.diff(interval_starts, append=len(rows))
    )
    is_repeated = np.zeros(len(text), dtype=bool)
    is_repeated[positions[in_later_doc & (row_ranks != NO_WINDOW)]] = True
    return is_repeated
