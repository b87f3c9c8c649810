"""Document quality filtering based on heuristic rules and similarity to trusted text.

Two multinomials over hashed unigrams and bigrams are fitted, one on the trusted documents and one on
the whole corpus (Xie et al., 2023). A document's score is the mean log-likelihood ratio of its n-grams.
Tokens are case-sensitive runs of alphanumerics or of punctuation, so all-caps text, menus and symbol
spam stand out. Filtering uses a fixed threshold, with no sampling.

Null or blank texts have no words, score 0 and fail the rules. Long texts are not truncated. The threshold
is inclusive. Every row is counted and evaluated, including duplicates, regardless of its id. Without
trusted text the two multinomials are identical, so only the rules affect the result.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.llm.batches import map_chunks, sum_over_chunks
from marginbook.llm.ragged import sequence_ids
from marginbook.llm.words import Spans, TextBytes, mix64, window_hashes

SYMBOLS = b"#*$%&|<>"

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_REPEAT_WORDS = 3

# Token class per byte: 0 for whitespace, 1 for word characters (including all non-ASCII), 2 for punctuation.
_TOKEN_KINDS = np.array(
    [
        (
            0
            if bytes([byte]).isspace()
            else 1 if byte >= 0x80 or bytes([byte]).isalnum() else 2
        )
        for byte in range(256)
    ],
    np.int8,
)
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def fit_likelihood_ratios(docs: DataFrame, trusted: Column) -> np.ndarray:
    """Return the natural log of each bucket's probability in the `trusted` rows divided by that in all rows."""

    def accumulate_counts(chunk: pa.RecordBatch, counts: np.ndarray) -> None:
        text_ids, buckets = _hash_ngrams(TextBytes(chunk["text"]))
        is_trusted = chunk["trusted"].fill_null(False).to_numpy(zero_copy_only=False)
        counts[0] += np.bincount(buckets, minlength=_BUCKETS)
        counts[1] += np.bincount(buckets[is_trusted[text_ids]], minlength=_BUCKETS)

    corpus_counts, trusted_counts = sum_over_chunks(
        docs.select("text", trusted.alias("trusted")), accumulate_counts, (2, _BUCKETS)
    )
    corpus_probs = (corpus_counts + 1) / (corpus_counts + 1).sum()
    # Smooth the trusted distribution towards the corpus so a small trusted sample does not produce extreme ratios.
    prior = max(_BUCKETS, 0.01 * trusted_counts.sum())
    return np.log(
        (trusted_counts + prior * corpus_probs)
        / (trusted_counts.sum() + prior)
        / corpus_probs
    )


def evaluate_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    threshold: float = -0.25,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `carry` columns, text metrics, `log_ratio`, `base_failed` and `kept` for each input row.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines
    that duplicate an earlier line) and `n_repeat_words` (words in a trigram that repeats within the text).
    """

    def compute_metrics(chunk: pa.RecordBatch) -> dict:
        text = TextBytes(chunk["text"])
        in_word = text.in_word()
        words = text.runs(in_word)
        text_ids, buckets = _hash_ngrams(text)
        n_ngrams = np.bincount(text_ids, minlength=len(chunk))
        return {
            "n_words": words.per_text,
            "word_chars": text.count(in_word & (text.data & 0xC0 != 0x80)),
            "n_symbols": text.count(_IS_SYMBOL.take(text.data)),
            "n_dup_lines": _count_duplicate_lines(text, words),
            "n_repeat_words": _count_repeated_words(text, words),
            "log_ratio": np.bincount(text_ids, log_ratios[buckets], len(chunk))
            / np.maximum(n_ngrams, 1),
        }

    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"
    metrics = map_chunks(
        docs.select(*dict.fromkeys([*carry, "text"])),
        compute_metrics,
        schema,
        carry=carry,
    )
    fails_rules = F.expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    return metrics.withColumns(
        {
            "base_failed": fails_rules,
            "kept": ~fails_rules & (F.col("log_ratio") >= threshold),
        }
    )


def _hash_ngrams(text: TextBytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    tokens = text.runs(_TOKEN_KINDS.take(text.data))
    text_ids = sequence_ids(tokens.per_text)
    unigrams = text.hashes(tokens)
    bigram_starts = np.flatnonzero(text_ids[:-1] == text_ids[1:])
    hashes = np.append(unigrams, window_hashes(unigrams, 2)[bigram_starts])
    return np.append(text_ids, text_ids[bigram_starts]), (
        hashes >> (64 - _BUCKET_BITS)
    ).view(np.int64)


def _salt_hashes_by_text(hashes: np.ndarray, text_ids: np.ndarray) -> pd.Series:
    """Salt hashes with their text index so duplicates only match within the same text."""
    return pd.Series(hashes ^ mix64(text_ids.view(np.uint64)), copy=False)


def _count_duplicate_lines(text: TextBytes, words: Spans) -> np.ndarray:
    lines = text.runs(text.data != ord("\n"))
    text_ids = sequence_ids(lines.per_text)
    has_word = np.searchsorted(words.start, lines.end) > np.searchsorted(
        words.start, lines.start
    )
    is_duplicate = (
        _salt_hashes_by_text(text.hashes(lines), text_ids).duplicated().to_numpy()
    )
    return np.bincount(text_ids[is_duplicate & has_word], minlength=len(lines.per_text))


def _count_repeated_words(text: TextBytes, words: Spans) -> np.ndarray:
    text_ids = sequence_ids(words.per_text)
    starts = np.flatnonzero(
        text_ids[: 1 - _REPEAT_WORDS] == text_ids[_REPEAT_WORDS - 1 :]
    )
    ngrams = _salt_hashes_by_text(
        window_hashes(text.hashes(words), _REPEAT_WORDS)[starts], text_ids[starts]
    )
    is_repeated = np.zeros(len(text_ids), bool)
    is_repeated[
        starts[ngrams.duplicated(keep=False).to_numpy(), None]
        + np.arange(_REPEAT_WORDS)
    ] = True
    return np.bincount(text_ids[is_repeated], minlength=len(words.per_text))
