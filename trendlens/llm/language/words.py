"""Tokenises a batch of texts and extracts hashed features for each distinct word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendlens.llm.arrays import code_points, lengths_to_offsets, mix64
from trendlens.llm.batches import list_array, split_words

FEATURE_BITS = 17
_MAX_NGRAM_LENGTH = 3
# Includes the word boundary marker.
_MAX_AFFIX_LENGTH = 5
_WORD_BOUNDARY = 1
# 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_to_feature_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.intp)


class Words:
    """Whitespace-delimited tokens that contain a letter, lowercased and stripped of non-letters.

    `occurrences` holds the vocabulary index of each token across all texts, and `offsets` marks
    where each text's tokens begin. `numbers` holds each token's original index within its text,
    counting tokens without letters.
    """

    def __init__(self, texts: pa.Array):
        vocab, occurrences, offsets = split_words(texts)
        joined = pc.binary_join(list_array(vocab, [0, len(vocab)]), "  ")
        decoded = joined.cast(pa.binary())[0].as_py().decode(errors="replace")
        self._letters = _normalise_code_points(code_points(f" {decoded} "))
        boundaries = np.flatnonzero(self._letters == _WORD_BOUNDARY)
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] + 1 - boundaries[::2]

        valid_indices = np.flatnonzero(self.lengths[occurrences] > 2)
        self.occurrences = occurrences[valid_indices]
        self.offsets = np.searchsorted(valid_indices, offsets)
        self.texts = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        self.numbers = valid_indices - offsets[self.texts]

    @cached_property
    def _places(self) -> np.ndarray:
        """The index of each letter and boundary marker within its word."""
        return np.arange(len(self._letters)) - np.repeat(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        return np.add.reduceat(mix64(self._places << 21 | self._letters), self.starts)

    def features(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return hashed n-grams per letter or boundary marker, and affixes per distinct word."""
        remaining = np.repeat(self.lengths, self.lengths) - self._places
        ends = lengths_to_offsets(self.lengths)[1:]
        ngrams, affixes = [], []
        hashes = np.zeros(len(self._letters), np.uint64)
        for size in range(1, _MAX_AFFIX_LENGTH + 1):
            hashes += np.roll(self._letters, 1 - size) * (remaining >= size)
            hashes *= _HASH_MULTIPLIER
            if size <= _MAX_NGRAM_LENGTH:
                ngrams.append(hash_to_feature_index(hashes))
            else:
                affixes.append(hash_to_feature_index(hashes[self.starts]))
                affixes.append(
                    hash_to_feature_index(~hashes[np.maximum(ends - size, self.starts)])
                )
        return ngrams, affixes


def _normalise_code_points(codes: np.ndarray) -> np.ndarray:
    """Lowercase letters, map spaces to boundary markers and drop all other characters."""
    lookup = np.bincount(codes).astype(np.uint32)
    unique_codes = np.flatnonzero(lookup)
    lookup[unique_codes] = [
        ord(char.lower()[0]) * char.isalpha() for char in map(chr, unique_codes)
    ]
    lookup[ord(" ")] = _WORD_BOUNDARY
    normalised = lookup[codes]
    return normalised[normalised > 0]
