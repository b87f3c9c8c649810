"""A gap-weighted subsequence kernel on words (Lodhi et al., 2002), with sentences as bags of words.

Word similarity is based on shared three-character subsequences, including word boundaries. A subsequence
may skip up to two characters and its weight decays with each skip, so the kernel tolerates an inserted or
deleted letter. The kernel of two sentences is the sum over all pairs of their words.
"""

import zlib
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from marginbook.llm.ragged import sequence_ids, positions, run_starts
from marginbook.llm.words import (
    FIRST_LETTER,
    LINE_END,
    SPACE,
    STOP,
    fold_letters,
    mix64,
)

GAP_DECAY = 0.7
# Exponent applied to the normalised kernel to suppress the combined contribution of many unrelated words.
DEGREE = 3

# Possible offsets of a subsequence's second and third characters, relative to its first.
_PATTERNS = list(combinations(range(1, 5), 2))
# Minimum number of consecutive single letters to merge into one spelled-out word.
_SPELLED_OUT = 4
# Each occurrence is bit-packed into one integer: word index within the batch, subsequence hash and gap length.
_WORD_BITS, _HASH_BITS, _GAP_BITS = 9, 53, 2


class Sentences(NamedTuple):
    """A tokenised batch of texts.

    `word` and `sentence` hold each token's vocabulary and sentence index. `text` holds each sentence's text index.
    """

    vocabulary: pa.BinaryArray
    word: np.ndarray
    sentence: np.ndarray
    text: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences of whitespace-delimited words, normalised to lowercase letters in UTF-32.

    For example, `S.c*u-m` and `s c u m` both become `scum`. A sentence ends at a line break, or at
    `.`, `!` or `?` followed by whitespace.
    """
    code_points, lengths = fold_letters(texts)
    is_letter = code_points >= FIRST_LETTER
    separators = np.flatnonzero((code_points == SPACE) | (code_points == LINE_END))
    letter_offsets = np.cumsum(is_letter, dtype=np.int32)[separators]
    sentence_ids = np.cumsum(
        (code_points[separators] == LINE_END) | (code_points[separators - 1] == STOP)
    )

    word_lengths = np.diff(letter_offsets)
    word_indices = np.flatnonzero(word_lengths)
    text_ids = np.searchsorted(
        np.cumsum(lengths), separators[word_indices], side="right"
    )
    # A run is either one multi-letter word or consecutive single letters within the same text.
    run_offsets = run_starts(
        np.where(word_lengths[word_indices] == 1, text_ids, -1 - word_indices)
    )
    run_lengths = np.diff(run_offsets, append=len(word_indices))
    is_word_start = np.repeat(run_lengths < _SPELLED_OUT, run_lengths)
    is_word_start[run_offsets] = True
    word_indices = word_indices[is_word_start]
    text_ids = text_ids[is_word_start]

    byte_offsets = 4 * np.append(letter_offsets[word_indices], letter_offsets[-1])
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(code_points[is_letter])]
    encoded = pa.Array.from_buffers(
        pa.binary(), len(word_indices), buffers
    ).dictionary_encode()
    sentence_starts = run_starts(sentence_ids[word_indices])
    return Sentences(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sequence_ids(np.diff(sentence_starts, append=len(word_indices))),
        text_ids[sentence_starts],
    )


def obfuscate_words(words: pa.BinaryArray) -> pa.BinaryArray:
    """Insert `*`, which never occurs in a normalised word, into each word at a hash-derived position."""
    noise_char = "*".encode("utf-32-le")
    insertion_points = [
        (word, 4 + 4 * (zlib.crc32(word) % max(len(word) // 4 - 1, 1)))
        for word in words.to_pylist()
    ]
    return pa.array(
        [
            word[:offset] + noise_char + word[offset:]
            for word, offset in insertion_points
        ],
        pa.binary(),
    )


class Landmarks:
    """Landmark words with an inverted index of their subsequences, for comparing any word against all of them."""

    def __init__(self, words: list[bytes]) -> None:
        self.words = words
        features = [
            _extract_subsequences(pa.array([word], pa.binary()))[1:] for word in words
        ]
        hashes, weights = map(np.concatenate, zip(*features, strict=True))
        order = np.argsort(hashes, kind="stable")
        self._landmark = sequence_ids(
            np.array([len(landmark_hashes) for landmark_hashes, _ in features])
        )[order]
        self._weight = weights[order]
        self._first = run_starts(hashes[order])
        self._count = np.diff(self._first, append=len(order))
        self._hashes = pd.Index(hashes[order][self._first])

    def kernel(
        self, words: pa.BinaryArray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the word-by-landmark kernel matrix, or its product with `weights` if provided."""
        n_landmarks = len(self.words)
        batch_size = 1 << _WORD_BITS
        results = [np.zeros((0, n_landmarks) if weights is None else 0)]
        for batch in (
            words[start : start + batch_size]
            for start in range(0, len(words), batch_size)
        ):
            word_ids, hashes, feature_weights = _extract_subsequences(batch)
            entries = self._hashes.get_indexer(hashes)
            matched = np.flatnonzero(entries >= 0)
            counts = self._count[entries[matched]]
            query_idx = np.repeat(matched, counts)
            posting_idx = np.repeat(self._first[entries[matched]], counts) + positions(
                counts
            )
            flat_idx = word_ids[query_idx] * n_landmarks + self._landmark[posting_idx]
            products = feature_weights[query_idx] * self._weight[posting_idx]
            cosines = (
                np.bincount(flat_idx, products, len(batch) * n_landmarks)
                .reshape(-1, n_landmarks)
                .astype(np.float32)
            )
            kernel = np.prod([cosines] * DEGREE, axis=0)
            results.append(
                kernel if weights is None else kernel @ weights.astype(np.float32)
            )
        return np.concatenate(results)

    def whitening(self) -> np.ndarray:
        """Return the Nyström projection from kernel rows to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(pa.array(self.words, pa.binary()))
        )
        return eigenvectors / np.sqrt(np.maximum(eigenvalues, 1e-4))


def _extract_subsequences(
    words: pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index, hash and weight (L2-normalised per word) of each word's distinct subsequences."""
    boundary = " ".encode("utf-32-le")
    padded = pc.binary_join_element_wise(boundary, words, boundary, b"")
    lengths = pc.binary_length(padded).to_numpy() // 4
    first_hashes = mix64(
        np.frombuffer(padded.buffers()[2], np.uint32, lengths.sum()).astype(np.uint64)
    )
    second_hashes = mix64(first_hashes)
    third_hashes = mix64(second_hashes)
    word_prefixes = sequence_ids(lengths).view(np.uint64) << (_HASH_BITS + _GAP_BITS)
    hash_mask = ((1 << _HASH_BITS) - 1) << _GAP_BITS
    pattern_occurrences = []
    for middle, last in _PATTERNS:
        count = max(len(word_prefixes) - last, 0)
        hashes = (
            first_hashes[:count]
            ^ second_hashes[middle : middle + count]
            ^ third_hashes[last:]
        ) & hash_mask
        pattern_occurrences.append(
            (word_prefixes[last:] | hashes | (last - 2))[
                word_prefixes[:count] == word_prefixes[last:]
            ]
        )
    occurrences = np.sort(np.concatenate(pattern_occurrences))
    starts = run_starts(occurrences >> _GAP_BITS)
    decay = GAP_DECAY ** np.arange(1 << _GAP_BITS)
    subsequence_ids = sequence_ids(np.diff(starts, append=len(occurrences)))
    weights = np.bincount(
        subsequence_ids, decay.take((occurrences & (len(decay) - 1)).view(np.int64))
    )
    word_ids = (occurrences[starts] >> (_HASH_BITS + _GAP_BITS)).view(np.int64)
    return (
        word_ids,
        occurrences[starts] & hash_mask,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )
