"""Linear-time byte-pair encoding of a single word, without replaying the merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that the pair's concatenated text encodes to the same two tokens. The encoder greedily
takes the longest token compatible with the previous one and backtracks when there is none.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache

import ahocorasick

# Code point offset added to a word's last character when the vocabulary has an end-of-word suffix.
# The entire byte-level alphabet is below this value, so shifted characters cannot collide with it.
_WORD_END_SHIFT = 0x400
_PAIR_TABLE_SIZE = 1 << 17


class BacktrackingEncoder:
    """BPE encoder that indexes tokens by rank: base symbols first, then merges in order."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Iterable[Sequence[str]],
        suffix: str,
    ):
        self._suffix = suffix
        names = [name for name in vocabulary if len(name.removesuffix(suffix)) == 1]
        patterns = [
            name if len(name) == 1 else self._mark_end(name[0]) for name in names
        ]
        self._symbols = len(names)
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        ranks = {name: token for token, name in enumerate(names)}
        for left_name, right_name in merges:
            left, right, token = ranks.get(left_name), ranks.get(right_name), len(names)
            # Skip unreachable merges, where an earlier merge always crosses the pair's boundary.
            if (
                left is not None
                and right is not None
                and self._stay_apart(left, right, token)
            ):
                self._halves[token], self._merged[left, right] = (left, right), token
                ranks[left_name + right_name] = token
                names.append(left_name + right_name)
                patterns.append(patterns[left] + patterns[right])

        self._ids = [vocabulary[name] for name in names]
        self._lengths = [len(pattern) for pattern in patterns]
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, pattern in enumerate(patterns):
            self._matcher.add_word(pattern, token)
        self._matcher.make_automaton()
        self._shorter = [self._longest_proper_prefix(pattern) for pattern in patterns]
        # A full pair compatibility table would have billions of entries, so use an LRU cache.
        self._compatible = lru_cache(_PAIR_TABLE_SIZE)(self._stay_apart)

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a non-empty word written in the vocabulary's alphabet."""
        lengths = self._lengths
        next_prefix = self._shorter
        is_compatible = self._compatible
        word_length = len(word)
        longest_match = [0] * word_length
        for last_index, token in self._matcher.iter(self._mark_end(word)):
            longest_match[last_index + 1 - lengths[token]] = token

        tokens: list[int] = []
        # Only one compatible sequence ends at a position, so we backtrack from each at most once.
        dead_ends = set()
        position, token = 0, longest_match[0]
        while True:
            end = position + lengths[token]
            if end not in dead_ends and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                if end == word_length:
                    return [self._ids[token] for token in tokens]
                position, token = end, longest_match[end]
                continue
            while next_prefix[token] is None:
                dead_ends.add(position)
                token = tokens.pop()
                position -= lengths[token]
            token = next_prefix[token]

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge with rank below `rank_limit` crosses the tokens' boundary.

        Undoes their merges in reverse order, checking the pair at the boundary after each step.
        """
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < self._symbols > right:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                # When the same merge applies at two positions, the leftmost takes precedence.
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def _mark_end(self, word: str) -> str:
        return (
            word[:-1] + chr(ord(word[-1]) + _WORD_END_SHIFT) if self._suffix else word
        )

    def _longest_proper_prefix(self, pattern: str) -> int | None:
        prefixes = (pattern[:length] for length in range(len(pattern) - 1, 0, -1))
        return next(
            (self._matcher.get(text) for text in prefixes if text in self._matcher),
            None,
        )
