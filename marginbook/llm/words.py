"""Vectorised word splitting and hashing for batches of texts, without allocating a Python object per word.

Words are compared by their 64-bit hashes. Null texts are treated as empty.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marginbook.llm.ragged import positions, start_offsets

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Character classes that `fold_letters` assigns to non-letters. All are below `FIRST_LETTER`.
OTHER, STOP, SPACE, LINE_END = range(4)
FIRST_LETTER = ord("A")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + _GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window of `window_size` elements starting at each position, zero-padding the end."""
    combined = hashes.copy()
    for offset in range(1, window_size):
        combined *= _GOLDEN_RATIO_64
        combined[:-offset] += hashes[offset:]
    return mix64(combined)


class Spans(NamedTuple):
    """Non-empty byte ranges sorted by offset, and the number of ranges per text."""

    start: np.ndarray
    end: np.ndarray
    per_text: np.ndarray


class TextBytes:
    """Newline-terminated texts in one contiguous UTF-8 buffer, `data`, with their start positions in `offsets`."""

    def __init__(self, texts: pa.Array) -> None:
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.offsets = np.frombuffer(
            terminated.buffers()[1], np.int32, len(terminated) + 1
        )
        padded = np.append(
            np.frombuffer(terminated.buffers()[2], np.uint8, self.offsets[-1]),
            np.zeros(8, np.uint8),
        )
        self.data = padded[:-8]
        self._eight_bytes_from = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace."""
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    def runs(self, byte_classes: np.ndarray) -> Spans:
        """Return the maximal runs of bytes with the same non-zero class. Line feeds must have class 0."""
        boundaries = np.flatnonzero(
            np.diff(byte_classes, prepend=byte_classes.dtype.type(0)) != 0
        )
        nonzero_runs = np.flatnonzero(byte_classes[boundaries])
        start = boundaries[nonzero_runs]
        return Spans(
            start,
            boundaries[nonzero_runs + 1],
            np.diff(np.searchsorted(start, self.offsets)),
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.add.reduceat(mask, self.offsets[:-1], dtype=np.int64)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Hash the full contents of each span in 8-byte blocks."""
        lengths = spans.end - spans.start
        result = mix64(self._load(spans.start, lengths)) + lengths.view(np.uint64)
        long_spans = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_spans] - 1) // 8
        block_offsets = 8 * (positions(n_extra_blocks) + 1)
        span_idx = np.repeat(long_spans, n_extra_blocks)
        block_hashes = mix64(
            self._load(
                spans.start[span_idx] + block_offsets, lengths[span_idx] - block_offsets
            )
        )
        result[long_spans] += np.add.reduceat(
            mix64(block_hashes + block_offsets.view(np.uint64)),
            start_offsets(n_extra_blocks),
        )
        return result

    def _load(self, start: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return self._eight_bytes_from[start] << (
            8 * np.maximum(8 - remaining_bytes, 0)
        ).view(np.uint64)


def lower_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word after ASCII lower-casing, and the word count of each text."""
    text_bytes = TextBytes(pc.ascii_lower(texts))
    word_spans = text_bytes.runs(text_bytes.in_word())
    return text_bytes.hashes(word_spans), word_spans.per_text


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts as UTF-8, substituting the replacement character for invalid bytes."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
    ]


def fold_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Map letters to lower-case code points and non-letters to their character class.

    Each text is padded with `LINE_END` on both sides. Returns the codes and each text's padded length.
    """
    padded_texts = [f"\n{text}\n" for text in decode_texts(texts)]
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
    alphabet = np.union1d(np.arange(0x100), code_points[code_points >= 0x100])
    lookup_table = np.zeros(alphabet[-1] + 1, np.uint32)
    lookup_table[alphabet] = [
        _fold_character(chr(code_point)) for code_point in alphabet
    ]
    return lookup_table.take(code_points), np.array(
        [len(text) for text in padded_texts], np.int64
    )


def _fold_character(character: str) -> int:
    if character.isalpha():
        return ord(character.lower()[0])
    if character.isspace():
        return LINE_END if character == "\n" else SPACE
    return STOP if character in ".!?" else OTHER
