"""Shingle sets and their parity sketches.

A sketch is an array of buckets. Each shingle is hashed to one bucket and XORed into it. When two sketches
are compared, shared shingles cancel out and each unshared shingle affects one bucket. The Hamming
distance between the sketches is therefore a lower bound on the size of the sets' symmetric difference.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from marginbook.llm.ragged import sequence_ids, run_starts, start_offsets
from marginbook.llm.words import lower_word_hashes, mix64, window_hashes

# Sets of up to 2**4 shingles share the lowest size band. Each subsequent band doubles the size limit.
_MIN_BAND = 4
_BITS_PER_SHINGLE = 8

Counts = int | np.ndarray | Column


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct `width`-word shingle hashes.

    A text with fewer than `width` words produces a single shingle, or none if it has no words.
    """
    hashes, word_counts = lower_word_hashes(texts)
    padded = np.zeros(len(hashes) + width * len(word_counts), np.uint64)
    padded[np.arange(len(hashes)) + width * sequence_ids(word_counts)] = hashes
    windows = window_hashes(padded, width)
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_shingles = [
        np.sort(windows[start : start + size])
        for start, size in zip(start_offsets(word_counts + width), sizes, strict=True)
    ]
    return [shingles[run_starts(shingles)] for shingles in sorted_shingles]


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit fingerprint of a shingle set."""
    return shingles.sum().tobytes() + mix64(shingles).sum().tobytes()


def build_bit_sketches(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build equal-width sketches with one bit per bucket, each packed into a row of uint64 values."""
    width = 64 * (1 + _BITS_PER_SHINGLE * max(map(len, shingle_sets)) // 64)
    parities = (
        np.bincount((shingles % width).astype(np.int64), minlength=width) & 1
        for shingles in shingle_sets
    )
    return np.stack(
        [np.packbits(bits.astype(bool)).view(np.uint64) for bits in parities]
    )


@dataclass(frozen=True)
class Threshold:
    """A minimum Jaccard similarity, stored as an exact fraction, and the bounds derived from it."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0 < similarity <= 1:
            raise ValueError(
                f"similarity must be above 0 and at most 1, got {similarity}"
            )
        return cls(
            *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def allows(self, difference: Counts, total_size: Counts) -> Counts:
        """Return whether two sets meet the threshold, given their symmetric difference size and summed sizes."""
        return difference * (self.denominator + self.numerator) <= total_size * (
            self.denominator - self.numerator
        )

    def largest_difference(self, size: int) -> int:
        return size * (self.denominator - self.numerator) // self.numerator

    def smallest_partner(self, size: int) -> int:
        return -(-size * self.numerator // self.denominator)


def generate_join_keys(
    shingles: np.ndarray, threshold: Threshold
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield an extra key count (`spare`) and join keys for each size band that may hold a smaller or equal-size match.

    A key combines a 64-bit bucket of the band's sketch with its position. Similar sets differ in at most
    `largest_difference` buckets, so by the pigeonhole principle the remaining buckets match. Each set
    emits that many buckets plus some extra, in descending order of shingle count. All sets use the same
    ranking rule, so two similar sets share more than `spare` keys in the smaller set's band.
    """
    size = len(shingles)
    if size == 0:
        return
    min_match_size = threshold.smallest_partner(size)
    for band in range(_size_band(min_match_size), _size_band(size) + 1):
        n_buckets = 3 * _join_key_count(1 << band, threshold) // 2
        bucket_ids = ((shingles >> 32) * n_buckets >> 32).view(np.int64)
        bucket_starts = run_starts(bucket_ids)
        keys = np.arange(band << 48, (band << 48) + n_buckets, dtype=np.uint64)
        keys[bucket_ids[bucket_starts]] ^= np.bitwise_xor.reduceat(
            shingles, bucket_starts
        )
        ranked_buckets = np.argsort(
            -np.bincount(bucket_ids, minlength=n_buckets), kind="stable"
        )
        selected_buckets = ranked_buckets[
            : _join_key_count(min(size, 1 << band), threshold)
        ]
        yield _extra_key_count(min_match_size), keys[selected_buckets].view(np.int64)


def _size_band(size: int) -> int:
    return max((size - 1).bit_length(), _MIN_BAND)


def _extra_key_count(size: int) -> int:
    return size // 16 + min(size // 4, 8)


def _join_key_count(size: int, threshold: Threshold) -> int:
    return threshold.largest_difference(size) + 1 + _extra_key_count(size)
