"""Batched inference for linear-chain conditional random fields over variable-length sequences.

`scores[label, position]` holds the concatenated sequences' emission scores, `is_start` marks where
each sequence begins, and `transitions[from, to]` scores adjacent labels. Positions are split into
short windows, and message passing is vectorized across them. Each window estimates its incoming
message from the tail of the previous window and is recomputed until the estimate matches that
window's outgoing message. The result is equivalent to a single pass over the whole sequence.
"""

from collections.abc import Callable

import numpy as np

_WINDOW = 64
_OVERLAP = 12
_TOLERANCE = 1e-5

_Step = Callable[[np.ndarray, np.ndarray], np.ndarray]


def compute_marginals(
    scores: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute per-position label probabilities with the forward-backward algorithm."""
    forward, emissions, backward = _compute_messages(
        scores, is_start, transitions, _sum_step
    )
    return _normalise(forward * emissions * backward)


def viterbi_decode(
    scores: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the labels on the highest-scoring path through each sequence."""
    forward, emissions, backward = _compute_messages(
        scores, is_start, transitions, _max_step
    )
    return (forward * emissions * backward).argmax(axis=0)


def gradients(
    scores: np.ndarray,
    is_start: np.ndarray,
    transitions: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and transition gradients of the negative log-likelihood of `labels`."""
    forward, emissions, backward = _compute_messages(
        scores, is_start, transitions, _sum_step
    )
    score_grad = _normalise(forward * emissions * backward)
    score_grad[labels, np.arange(len(labels))] -= 1

    non_starts = np.flatnonzero(~is_start)
    left = (forward * emissions)[:, non_starts - 1]
    right = (emissions * backward)[:, non_starts]
    weights = np.exp(transitions)
    transition_grad = weights * (
        left / (left * (weights @ right)).sum(axis=0) @ right.T
    )
    np.subtract.at(transition_grad, (labels[non_starts - 1], labels[non_starts]), 1)
    return score_grad, transition_grad


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with a learning rate that decays to 0."""

    def __init__(
        self, parameters: list[np.ndarray], learning_rate: float, total_steps: int
    ):
        self._state = [
            (array, np.zeros_like(array), np.zeros_like(array)) for array in parameters
        ]
        self._rate = learning_rate
        self._steps = total_steps
        self._done = 0

    def step(self, grads: list[np.ndarray]) -> None:
        """Update the parameters in place."""
        step_size = self._rate * min(1, 2 * (1 - self._done / self._steps))
        self._done += 1
        step_size *= (1 - 0.99**self._done) ** 0.5 / (1 - 0.9**self._done)
        for (parameter, first_moment, second_moment), grad in zip(
            self._state, grads, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-2)


def _sum_step(beliefs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return weights.T @ beliefs


def _max_step(beliefs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (weights[:, :, None] * beliefs[:, None, :]).max(axis=0)


def _normalise(beliefs: np.ndarray) -> np.ndarray:
    return beliefs / beliefs.sum(axis=0)


def _compute_messages(
    scores: np.ndarray, is_start: np.ndarray, transitions: np.ndarray, step: _Step
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the forward messages, emission potentials and backward messages at each position."""
    emissions = np.exp(scores - scores.max(axis=0))
    weights = np.exp(transitions)
    is_end = np.roll(is_start, -1)
    backward = _compute_incoming_messages(
        emissions[:, ::-1], is_end[::-1], weights.T, step
    )[:, ::-1]
    return (
        _compute_incoming_messages(emissions, is_start, weights, step),
        emissions,
        backward,
    )


def _compute_incoming_messages(
    emissions: np.ndarray, is_start: np.ndarray, weights: np.ndarray, step: _Step
) -> np.ndarray:
    n_labels, n_positions = emissions.shape
    n_windows = n_positions // _WINDOW + 1
    padding = 0, n_windows * _WINDOW - n_positions
    emissions = np.pad(emissions, ((0, 0), padding), constant_values=1).reshape(
        n_labels, n_windows, _WINDOW
    )
    emissions = emissions.transpose(2, 0, 1).copy()
    is_start = (
        np.pad(is_start, padding, constant_values=True)
        .reshape(n_windows, _WINDOW)
        .T.copy()
    )
    messages = np.empty_like(emissions)

    def propagate(
        message: np.ndarray, windows: np.ndarray | slice, start: int
    ) -> np.ndarray:
        for t in range(start, _WINDOW):
            messages[t][:, windows] = message = np.where(
                is_start[t, windows], 1, message
            )
            message = _normalise(step(message * emissions[t][:, windows], weights))
        return message

    outgoing = propagate(np.ones_like(emissions[0]), slice(None), _WINDOW - _OVERLAP)
    incoming = np.roll(outgoing, 1, axis=1)
    outgoing = propagate(incoming, slice(None), 0)
    while True:
        new_incoming = np.roll(outgoing, 1, axis=1)
        changed = (np.abs(new_incoming - incoming) > _TOLERANCE * new_incoming).any(
            axis=0
        )
        stale = np.flatnonzero(changed & ~is_start[0])
        if not len(stale):
            return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_positions]
        incoming[:, stale] = new_incoming[:, stale]
        outgoing[:, stale] = propagate(incoming[:, stale], stale, 0)
