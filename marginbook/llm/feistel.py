"""A keyed permutation of 0..size-1, computed element-wise without a lookup table."""

import hashlib

import numpy as np

from marginbook.llm.words import mix64

_ROUNDS = 8


def permute(values: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map each value through the permutation determined by `key`.

    A Feistel network permutes integers of an even bit width. It is reapplied to any result at or above
    `size` until the result is in range (cycle-walking; Black and Rogaway, 2002), which takes fewer than
    four iterations on average.
    """
    if len(values) and not (values.min() >= 0 and values.max() < size):
        raise ValueError(f"values must lie in 0..{size - 1}")
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _ROUNDS), "<u8"
    )
    result = values.astype(np.uint64)
    pending_indices = np.arange(len(result))
    while len(pending_indices):
        left = result[pending_indices] >> half_bits
        right = result[pending_indices] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        result[pending_indices] = left << half_bits | right
        pending_indices = pending_indices[result[pending_indices] >= size]
    return result.astype(np.int64)
