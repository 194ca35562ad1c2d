"""A small bidirectional LSTM in NumPy that scores labels for each symbol in a batch of windows.

The batch (window) dimension is the last axis of each array, so each time step takes only a few
long vectorised operations on buffers that stay in the CPU cache.
"""

from typing import NamedTuple

import numpy as np


class _StepCache(NamedTuple):
    """Activations from one time step in one direction, cached for backpropagation."""

    inputs: np.ndarray
    gates: np.ndarray
    cell_before: np.ndarray
    squashed: np.ndarray
    hidden: np.ndarray


class BiLstm:
    def __init__(
        self, symbols: int, labels: int, hidden: int, embedded: int, seed: int
    ):
        rng = np.random.default_rng(seed)

        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self._hidden = hidden
        self._embedding = init_weights(1, embedded, symbols)
        # Rows: input, forget and output gates, then candidate. Columns: hidden, embedding, bias.
        self._gates = init_weights(0.15, 2, 4 * hidden, hidden + embedded + 1)
        self._gates[:, hidden : 2 * hidden, -1] += 0.75
        self._output = init_weights(0.3, 2, labels, hidden)
        self._bias = init_weights(0, labels, 1)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self._embedding, self._gates, self._output, self._bias]

    def scores(
        self, symbols: np.ndarray, tape: list[_StepCache] | None = None, margin: int = 0
    ) -> np.ndarray:
        """Map `symbols[step, window]` to `scores[step, label, window]`, excluding the margins."""
        end = len(symbols) - margin
        scores = self._read(0, symbols[:end], tape)[margin:]
        scores += self._read(1, symbols[::-1][:end], tape)[margin:][::-1]
        scores += self._bias
        return scores

    def _read(
        self, direction: int, symbols: np.ndarray, tape: list[_StepCache] | None
    ) -> np.ndarray:
        """Run the forward pass for one direction and return its contribution to the scores.

        Sigmoid gates are computed as (1 + tanh) / 2. Gates and hidden state are stored at twice
        their value, and the weights applied to the hidden state are halved to compensate.
        """
        hidden_size, (seq_len, batch_size) = self._hidden, symbols.shape
        gate_weights = self._gates[direction].copy()
        output_weights = self._output[direction] / 2
        gate_weights[:, :hidden_size] /= 2
        inputs, gates, cell, cell_tanh = (
            _aligned_zeros(rows, batch_size)
            for rows in (
                gate_weights.shape[1],
                4 * hidden_size,
                hidden_size,
                hidden_size,
            )
        )
        inputs[-1] = 1
        hidden = inputs[:hidden_size]
        embedded = inputs[hidden_size:-1]
        sigmoid_gates = gates[: 3 * hidden_size]
        input_gate, forget_gate, output_gate, candidate = self._split(gates)
        scores = np.empty((seq_len, len(output_weights), batch_size), np.float32)
        for step in range(seq_len):
            self._embedding.take(symbols[step], 1, embedded, "wrap")
            np.matmul(gate_weights, inputs, out=gates)
            np.tanh(gates, out=gates)
            sigmoid_gates += 1
            if tape is not None:
                snapshot = inputs.copy(), gates.copy(), cell.copy()
            cell *= forget_gate
            input_gate *= candidate
            cell += input_gate
            cell *= 0.5
            np.tanh(cell, out=cell_tanh)
            np.multiply(output_gate, cell_tanh, out=hidden)
            np.matmul(output_weights, hidden, out=scores[step])
            if tape is not None:
                tape.append(_StepCache(*snapshot, cell_tanh.copy(), hidden.copy()))
        return scores

    def gradients(
        self, symbols: np.ndarray, tape: list[_StepCache], grad_scores: np.ndarray
    ) -> list[np.ndarray]:
        """Backpropagate `grad_scores` through `tape` and return each parameter's loss gradient."""
        hidden_size, seq_len = self._hidden, len(symbols)
        inputs, gates, prev_cell, cell_tanh, hidden = (
            np.array(list(zip(cached[:seq_len], cached[seq_len:])))
            for cached in zip(*tape)
        )
        gates[:, :, : 3 * hidden_size] /= 2
        inputs[:, :, :hidden_size] /= 2
        hidden /= 2
        input_gate, forget_gate, output_gate, candidate = self._split(gates)
        grad_outputs = np.stack([grad_scores, grad_scores[::-1]], axis=1)
        grad_hidden = self._output.swapaxes(1, 2) @ grad_outputs
        dhidden_dcell = output_gate * (1 - cell_tanh**2)
        grad_gates = np.concatenate(
            [candidate, prev_cell, cell_tanh, input_gate], axis=2
        )
        grad_gates[:, :, : 3 * hidden_size] *= (
            2 * gates[:, :, : 3 * hidden_size] * (1 - gates[:, :, : 3 * hidden_size])
        )
        grad_gates[:, :, 3 * hidden_size :] *= 1 - candidate**2

        transposed_weights = self._gates.swapaxes(1, 2).copy()
        grad_inputs = np.zeros((seq_len + 1, *inputs.shape[1:]), inputs.dtype)
        grad_cell = np.zeros_like(cell_tanh[0])
        for step in reversed(range(seq_len)):
            grad_state = grad_hidden[step] + grad_inputs[step + 1, :, :hidden_size]
            grad_cell += grad_state * dhidden_dcell[step]
            grad_gates[step] *= np.concatenate(
                [grad_cell, grad_cell, grad_state, grad_cell], axis=1
            )
            np.matmul(transposed_weights, grad_gates[step], out=grad_inputs[step])
            grad_cell *= forget_gate[step]

        grad_embedded = (
            grad_inputs[:-1, 0, hidden_size:-1] + grad_inputs[-2::-1, 1, hidden_size:-1]
        )
        grad_embedding = [
            np.bincount(symbols.ravel(), row.ravel(), self._embedding.shape[1])
            for row in grad_embedded.swapaxes(0, 1)
        ]
        return [
            np.array(grad_embedding, inputs.dtype),
            (grad_gates @ inputs.swapaxes(2, 3)).sum(axis=0),
            (grad_outputs @ hidden.swapaxes(2, 3)).sum(axis=0),
            grad_scores.sum(axis=(0, 2))[:, None],
        ]

    def _split(self, gates: np.ndarray) -> list[np.ndarray]:
        hidden_size = self._hidden
        return [
            gates[..., start : start + hidden_size, :]
            for start in range(0, 4 * hidden_size, hidden_size)
        ]


def _aligned_zeros(rows: int, columns: int) -> np.ndarray:
    """Allocate a cache-line-aligned zero matrix, which makes SIMD operations much faster."""
    buffer = np.zeros(rows * columns + 16, np.float32)
    start = -buffer.ctypes.data % 64 // buffer.itemsize
    return buffer[start : start + rows * columns].reshape(rows, columns)
