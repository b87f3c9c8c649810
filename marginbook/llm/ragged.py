"""Utilities for ragged arrays: variable-length sequences concatenated into one flat array."""

import numpy as np


def sequence_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the sequence index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence."""
    return np.cumsum(lengths) - lengths


def positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its sequence."""
    return np.arange(lengths.sum()) - np.repeat(start_offsets(lengths), lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


class Packing:
    """A time-major packed layout that lets each step of a recurrence be vectorised across sequences.

    `steps[t]` is the slice of a packed array holding the elements at position `t`. Sequences are sorted
    by descending length, so those still active are always a prefix of the previous step's rows.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = start_offsets(batch_sizes)
        self.steps = list(
            map(slice, step_offsets.tolist(), (step_offsets + batch_sizes).tolist())
        )
        self._places = step_offsets[positions(lengths)] + np.repeat(
            length_ranks, lengths
        )

    def pack(self, values: np.ndarray) -> np.ndarray:
        packed = np.empty_like(values)
        packed[self._places] = values
        return packed

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        return packed[self._places]
