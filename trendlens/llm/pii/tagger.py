"""Character-level BiLSTM-CRF tagger that labels each character with a PII kind or none.

The network scores a text in overlapping windows, and each character takes its scores from the
window in which it has context on both sides. Viterbi decoding then runs across the whole text, so
a value that crosses a window boundary is still tagged as one span.
"""

import math
import string
from collections.abc import Sequence

import numpy as np

from trendlens.llm import crf
from trendlens.llm.arrays import code_points, lengths_to_offsets, find_runs
from trendlens.llm.pii.lstm import BiLstm
from trendlens.llm.pii.patterns import KINDS, Span

# Character vocabulary. The last two entries represent out-of-vocabulary letters and symbols.
_ALPHABET = "\n 0" + string.ascii_lowercase + '@.-_+%()[]{}:,/="' + "é?"
# Label 0 is non-PII text.
_NUM_LABELS = 1 + len(KINDS)
_CORE, _MARGIN = 256, 24
# Fills whole cache lines but is not a power of two, which would cause cache conflicts between rows.
_WINDOWS_PER_BATCH = 1008
_CHARACTERS_PER_STEP = 4096
_SHORT_WINDOW = 64
# Softmax-margin training: the true label must lead by this margin (Gimpel and Smith, 2010).
_TARGET_MARGIN = 3.5
# Gradients are clipped to this global norm.
_MAX_GRADIENT = 100


def _encode_character(character: str) -> int:
    character = "0" if character in string.digits else character.lower()[0]
    if character not in _ALPHABET:
        character = "é" if character.isalpha() else " " if character.isspace() else "?"
    return _ALPHABET.index(character)


# Code points beyond the Latin blocks are encoded like the last letter in this table.
_SYMBOL_LOOKUP = np.array(
    [_encode_character(chr(code)) for code in range(0x250)], np.uint8
)


class Tagger:
    def __init__(
        self,
        examples: Sequence[tuple[str, Sequence[Span]]],
        steps: int = 500,
        seed: int = 0,
    ):
        """Train on texts with labelled spans. If there are no spans, the tagger tags nothing."""
        self._network = BiLstm(
            len(_ALPHABET), _NUM_LABELS, hidden=12, embedded=7, seed=seed
        )
        self._transitions = np.zeros((_NUM_LABELS, _NUM_LABELS), np.float32)
        self._has_learned = any(spans for _, spans in examples)
        if self._has_learned:
            self._fit(examples, steps, np.random.default_rng(seed))

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted PII spans for each text."""
        spans: list[list[Span]] = [[] for _ in texts]
        if not texts or not self._has_learned:
            return spans
        # Pad each text to a window boundary, with a margin so context never leaks between texts.
        sizes = [(len(text) + _MARGIN) // _CORE * _CORE + _CORE for text in texts]
        offsets = lengths_to_offsets(sizes)
        padded = "".join(text.ljust(size, "\n") for text, size in zip(texts, sizes))
        positions, scores = self._doubtful_scores(_symbols(padded))
        text_ids = np.searchsorted(offsets, positions, side="right") - 1
        positions -= offsets[text_ids]
        in_bounds = positions < np.array([len(text) for text in texts])[text_ids]
        positions = positions[in_bounds]
        text_ids = text_ids[in_bounds]
        scores = scores[:, in_bounds]

        is_start = (np.diff(positions, prepend=-2) != 1) | (
            np.diff(text_ids, prepend=-1) != 0
        )
        labels = crf.viterbi_decode(scores, is_start, self._transitions)
        starts, lengths = find_runs(labels, np.cumsum(is_start))
        is_pii = labels[starts] > 0
        for start, length in zip(starts[is_pii], lengths[is_pii]):
            pos = int(positions[start])
            spans[text_ids[start]].append(
                Span(KINDS[labels[start] - 1], pos, pos + int(length))
            )
        return spans

    def _doubtful_scores(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score all positions and return those that need Viterbi decoding, with their scores.

        Where label 0 leads by a large enough margin, transition scores cannot start a new span and
        can extend an adjacent one by only a few positions. Beyond that radius from any uncertain
        position, every best path has label 0, so those positions can be pruned.
        """
        max_gain = self._transitions.max() - self._transitions[0, 0]
        threshold = 2 * max_gain + 1
        radius = int(2 * np.ptp(self._transitions) / (max_gain + 1)) + 2
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(symbols, _MARGIN), _CORE + 2 * _MARGIN
        )[::_CORE]
        positions, candidate_scores = [], []
        for offset in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = np.ascontiguousarray(
                windows[offset : offset + _WINDOWS_PER_BATCH].T, np.intp
            )
            scores = self._network.scores(batch, margin=_MARGIN)
            is_uncertain = (
                scores[:, 0] - scores[:, 1:].max(axis=1) <= threshold
            ).T.ravel()
            padded = np.pad(is_uncertain, radius, constant_values=True)
            for shift in range(2 * radius + 1):
                is_uncertain |= padded[shift : shift + len(is_uncertain)]
            candidates = np.flatnonzero(is_uncertain)
            positions.append(offset * _CORE + candidates)
            candidate_scores.append(scores[candidates % _CORE, :, candidates // _CORE])
        return np.concatenate(positions), np.concatenate(candidate_scores).T

    def _fit(
        self,
        examples: Sequence[tuple[str, Sequence[Span]]],
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        texts = [
            text + "\n" * (1 if i % 8 else _MARGIN)
            for i, (text, _) in enumerate(examples)
        ]
        symbols = _symbols("".join(texts)).astype(np.intp)
        labels = np.zeros_like(symbols)
        for offset, (text, spans) in zip(
            lengths_to_offsets([len(text) for text in texts]), examples
        ):
            for kind, start, end in spans:
                labels[offset : offset + len(text)][start:end] = 1 + KINDS.index(kind)

        optimiser = crf.Adam(
            [*self._network.parameters, self._transitions], 0.03, steps
        )
        for step in range(steps):
            # Short windows train faster. Some full-length ones keep the state stable at that length.
            length = _SHORT_WINDOW if step % 10 else _CORE + 2 * _MARGIN
            starts = rng.integers(len(symbols), size=_CHARACTERS_PER_STEP // length)
            positions = (starts + np.arange(length)[:, None]) % len(symbols)
            tape: list = []
            scores = self._network.scores(symbols[positions], tape)
            scores = scores.transpose(1, 2, 0).reshape(_NUM_LABELS, -1)
            targets = labels[positions.T].ravel()
            scores[targets, np.arange(positions.size)] -= _TARGET_MARGIN
            is_start = np.arange(positions.size) % length == 0
            score_grad, transition_grad = crf.gradients(
                scores, is_start, self._transitions, targets
            )
            score_grad = score_grad.reshape(_NUM_LABELS, len(starts), length).transpose(
                2, 0, 1
            )
            grads = [
                *self._network.gradients(symbols[positions], tape, score_grad),
                transition_grad,
            ]
            grad_norm = math.hypot(*map(np.linalg.norm, grads))
            optimiser.step([grad / max(grad_norm / _MAX_GRADIENT, 1) for grad in grads])


def _symbols(text: str) -> np.ndarray:
    return _SYMBOL_LOOKUP.take(code_points(text), mode="clip")
