"""A small bidirectional LSTM that outputs one logit per sequence element."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from marginbook.llm.linear_models import sigmoid
from marginbook.llm.ragged import Packing, positions


class BiLstm(NamedTuple):
    """Model weights. `entry` and `recurrent` hold the input and recurrent gate weights for both directions.

    Inputs are the concatenated rows of all sequences and include a constant feature for the bias.
    """

    entry: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray

    @classmethod
    def random(cls, n_inputs: int, n_hidden: int, rng: np.random.Generator) -> "BiLstm":
        shapes = [
            (2, n_inputs, 4 * n_hidden),
            (2, n_hidden, 4 * n_hidden),
            (2, n_hidden),
        ]
        return cls(*[rng.normal(0, 0.05, shape).astype(np.float32) for shape in shapes])

    def logits(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return sum(run.logits for run in self._runs(inputs, lengths))

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> "BiLstm":
        """Compute gradients of the mean cross-entropy loss using backpropagation through time."""
        runs = self._runs(inputs, lengths)
        d_logits = (sigmoid(sum(run.logits for run in runs)) - labels) / len(labels)
        return BiLstm(
            *map(np.stack, zip(*[run.gradients(d_logits) for run in runs], strict=True))
        )

    def trained(
        self, batches: Iterable[tuple[np.ndarray, ...]], learning_rate: float = 0.02
    ) -> "BiLstm":
        """Return a copy of the model trained with one Adam step per batch of inputs, lengths and labels."""
        model = BiLstm(*[weights.copy() for weights in self])
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self] for _ in range(2)
        )
        for step, batch in enumerate(batches, start=1):
            for weights, gradient, m, v in zip(
                model,
                model.gradients(*batch),
                first_moments,
                second_moments,
                strict=True,
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                weights -= (
                    learning_rate
                    * (m / (1 - 0.9**step))
                    / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
                )
        return model

    def _runs(self, inputs: np.ndarray, lengths: np.ndarray) -> list["_Run"]:
        packing = Packing(lengths)
        rows = np.arange(len(inputs))
        reversed_rows = rows + np.repeat(lengths, lengths) - 1 - 2 * positions(lengths)
        orders = (packing.pack(rows), packing.pack(reversed_rows))
        return [
            _Run(inputs, packing.steps, *direction)
            for direction in zip(orders, *self, strict=True)
        ]


class _Run:
    """A single-direction LSTM pass over a batch. `order` lists the input row indices in processing order."""

    def __init__(
        self,
        inputs: np.ndarray,
        steps: list[slice],
        order: np.ndarray,
        input_weights: np.ndarray,
        recurrent_weights: np.ndarray,
        readout_weights: np.ndarray,
    ) -> None:
        self._inputs = inputs
        self._steps = steps
        self._order = order
        self._recurrent = recurrent_weights
        self._readout = readout_weights
        self._gates = (inputs @ input_weights)[order]
        self._cells, self._hidden = np.zeros(
            (2, len(order), len(readout_weights)), self._gates.dtype
        )
        cell = hidden = np.zeros_like(self._cells)
        for step in steps:
            n_active = step.stop - step.start
            self._gates[step] = sigmoid(
                self._gates[step] + hidden[:n_active] @ recurrent_weights
            )
            input_gate, forget_gate, output_gate, candidate = self._split(step)
            self._cells[step] = cell = forget_gate * cell[:n_active] + input_gate * (
                2 * candidate - 1
            )
            self._hidden[step] = hidden = output_gate * np.tanh(cell)
        self.logits = np.empty(len(order), self._gates.dtype)
        self.logits[order] = self._hidden @ readout_weights

    def gradients(
        self, d_logits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        d_logits = d_logits[self._order]
        d_hidden = np.outer(d_logits, self._readout)
        d_cells = np.zeros_like(self._cells)
        d_gates = np.zeros_like(self._gates)
        d_recurrent = np.zeros_like(self._recurrent)
        for t, step in reversed(list(enumerate(self._steps))):
            prev_start = self._steps[t - 1].start
            prev_step = slice(prev_start, prev_start + step.stop - step.start)
            input_gate, forget_gate, output_gate, candidate = self._split(step)
            tanh_cell = np.tanh(self._cells[step])
            d_cell = d_cells[step] + d_hidden[step] * output_gate * (1 - tanh_cell**2)
            prev_cell = self._cells[prev_step] if t else 0
            d_activations = [
                d_cell * (2 * candidate - 1),
                d_cell * prev_cell,
                d_hidden[step] * tanh_cell,
                2 * d_cell * input_gate,
            ]
            d_gates[step] = (
                np.hstack(d_activations) * self._gates[step] * (1 - self._gates[step])
            )
            if t:
                d_cells[prev_step] += d_cell * forget_gate
                d_hidden[prev_step] += d_gates[step] @ self._recurrent.T
                d_recurrent += self._hidden[prev_step].T @ d_gates[step]
        return (
            self._inputs[self._order].T @ d_gates,
            d_recurrent,
            d_logits @ self._hidden,
        )

    def _split(self, step: slice) -> np.ndarray:
        """Return the input, forget and output gates, and the candidate cell state scaled to [0, 1]."""
        return self._gates[step].reshape(-1, 4, len(self._readout)).swapaxes(0, 1)
