"""The forward-backward algorithm for a hidden Markov model, vectorised over batches of sequences.

Forward probabilities are rescaled to sum to one at every position (Rabiner, 1989), which avoids
underflow on long sequences. The exact likelihood is the product of the scaling factors.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from marginbook.llm.ragged import Packing, start_offsets

# A high initial self-transition probability lets states specialise by language and topic in a few iterations.
_INITIAL_PERSISTENCE = 0.98
# Smoothing weight of the background distribution in each state's emissions, so no symbol has zero probability.
_BACKGROUND_SHARE = 0.02


class HiddenMarkov(NamedTuple):
    """A hidden Markov model defined by its initial, transition and emission probabilities."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def guess(cls, background: np.ndarray, n_states: int, seed: int) -> "HiddenMarkov":
        """Initialise a model whose emissions are random perturbations of the `background` distribution."""
        noise = np.random.default_rng(seed).lognormal(size=(n_states, len(background)))
        transition = (
            _INITIAL_PERSISTENCE * np.eye(n_states)
            + (1 - _INITIAL_PERSISTENCE) / n_states
        )
        return cls(
            np.full(n_states, 1 / n_states), transition, _normalise(noise * background)
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, background: np.ndarray) -> "HiddenMarkov":
        """Estimate a model from expected counts (M-step), adding an average pseudocount of one per entry."""
        initial, transition, emission = _split_counts(counts)
        emission = _normalise(emission + len(background) * background)
        smoothed = (1 - _BACKGROUND_SHARE) * emission + _BACKGROUND_SHARE * background
        return cls(_normalise(initial + 1), _normalise(transition + 1), smoothed)

    @property
    def counts_shape(self) -> tuple[int, int]:
        """The count matrix shape: one row per state, concatenating initial, transition and emission counts."""
        n_states, n_symbols = self.emission.shape
        return n_states, 1 + n_states + n_symbols

    def log10_likelihood(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each non-empty sequence, marginalised over all state paths."""
        packing = Packing(lengths)
        scales = np.concatenate(
            [scale for _, scale in self._forward(packing, packing.pack(symbols))]
        )
        return np.add.reduceat(np.log10(packing.unpack(scales)), start_offsets(lengths))

    def add_expected_counts(
        self, symbols: np.ndarray, lengths: np.ndarray, counts: np.ndarray
    ) -> None:
        """Add expected counts to `counts` in place (the Baum-Welch E-step)."""
        initial, transition, emission = _split_counts(counts)
        packing = Packing(lengths)
        symbols = packing.pack(symbols).astype(np.int64)
        emission_by_symbol = np.ascontiguousarray(self.emission.T)
        occupancy = np.empty((len(self.initial), len(symbols)))
        # Scaled backward probabilities at the next position, weighted by that position's emission probabilities.
        weighted_beta = np.empty((0, len(self.initial)))
        forward_steps = list(
            zip(packing.steps, self._forward(packing, symbols), strict=True)
        )
        for step, (alpha, scale) in reversed(forward_steps):
            beta = np.ones_like(alpha)
            beta[: len(weighted_beta)] = weighted_beta @ self.transition.T
            transition += self.transition * (
                alpha[: len(weighted_beta)].T @ weighted_beta
            )
            occupancy[:, step] = (alpha * beta).T
            weighted_beta = (
                emission_by_symbol.take(symbols[step], axis=0) * beta / scale[:, None]
            )
        initial += occupancy[:, packing.steps[0]].sum(axis=1)
        emission += [
            np.bincount(symbols, weights, emission.shape[1]) for weights in occupancy
        ]

    def _forward(
        self, packing: Packing, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        emission_by_symbol = np.ascontiguousarray(self.emission.T)
        predicted = self.initial[None]
        ones = np.ones(len(self.initial))
        for step in packing.steps:
            alpha = emission_by_symbol.take(symbols[step], axis=0)
            alpha *= predicted[: len(alpha)]
            scale = alpha.dot(ones)
            alpha /= scale[:, None]
            predicted = alpha.dot(self.transition)
            yield alpha, scale


def _split_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return counts[:, 0], counts[:, 1 : 1 + len(counts)], counts[:, 1 + len(counts) :]


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
