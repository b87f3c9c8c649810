"""Text scoring with a hidden Markov language model trained on the full corpus.

Each text is tokenised into words, with A-Z lowercased, followed by an end token. The hidden states emit
frequent words directly. All other words map to one rare symbol, whose probability is distributed by
add-one smoothed counts, with one pseudocount for unseen words. These counts are joined from a
DataFrame, so the vocabulary size is unbounded.

A null or blank text contains only the end token. Texts are never truncated. Every row is counted,
including duplicates, and ids are ignored. A model trained on empty input has an empty vocabulary but
can still score texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.llm.batches import (
    CHUNK_BYTES,
    to_list_array,
    map_chunks,
    sum_over_chunks,
)
from marginbook.llm.hidden_markov import HiddenMarkov
from marginbook.llm.ragged import positions, start_offsets
from marginbook.llm.staging import join_lookup_table, materialise
from marginbook.llm.words import lower_word_hashes
from marginbook.runtime.scratch import scratch_scope

_END_TOKEN = 0
_END_SYMBOL, _RARE_SYMBOL = 0, 1
_MAX_SYMBOLS = 1 << 16
# Training texts are split into sequences of this length to balance the load. No tokens are dropped.
_TRAINING_TOKENS = 256


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model. `token_counts` covers all training tokens; `frequent` lists words with a dedicated symbol."""

    token_counts: DataFrame
    n_tokens: int
    n_distinct: int
    frequent: pd.Index
    symbol_counts: np.ndarray
    chain: HiddenMarkov


def fit_language_model(
    docs: DataFrame,
    states: int = 8,
    iterations: int = 5,
    frequent_words: int = _MAX_SYMBOLS - 2,
    min_count: int = 3,
    seed: int = 0,
) -> LanguageModel:
    """Count all tokens, then run `iterations` rounds of Baum-Welch over the full corpus.

    Up to `frequent_words` words that occur at least `min_count` times get a dedicated symbol.
    """
    if frequent_words > _MAX_SYMBOLS - 2:
        raise ValueError(f"frequent_words must be at most {_MAX_SYMBOLS - 2}")
    texts = docs.select("text")
    token_counts = materialise(_count_tokens(texts), "token-counts")
    n_tokens, n_distinct, n_texts = token_counts.selectExpr(
        "coalesce(sum(count), 0)",
        "count(*)",
        f"coalesce(sum(count) FILTER (WHERE token = {_END_TOKEN}), 0)",
    ).first()
    words = token_counts.where(f"token != {_END_TOKEN} AND count >= {min_count}")
    top_words = (
        words.orderBy(F.desc("count"), "token")
        .limit(frequent_words)
        .repartition(1)
        .toArrow()
        .sort_by("token")
    )
    vocabulary = pd.Index(top_words["token"].to_numpy())
    word_counts = top_words["count"].to_numpy()
    symbol_counts = np.append(
        [n_texts, n_tokens - n_texts - word_counts.sum()], word_counts
    )

    background_probs = (symbol_counts + 1) / (symbol_counts + 1).sum()
    hmm = HiddenMarkov.guess(background_probs, states, seed)
    with scratch_scope():
        sequences = materialise(
            _build_training_sequences(texts, vocabulary), "symbol-sequences"
        )
        for _ in range(iterations):
            hmm = HiddenMarkov.from_counts(
                _compute_expected_counts(sequences, hmm), background_probs
            )
    return LanguageModel(
        token_counts, n_tokens, n_distinct, vocabulary, symbol_counts, hmm
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `carry` columns, `n_tokens`, `n_known`, `unigram_score`, `score` and `perplexity` per row.

    `score` is the text's log10 probability under the model, and `unigram_score` is its log10 probability
    under an add-one smoothed unigram model. `n_known` counts the tokens that were seen in training.
    """
    texts = docs.select(F.struct(*carry).alias("carried"), "text")
    symbol_scores = _score_symbols(texts, model).withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    symbol_scores = materialise(symbol_scores, "symbol-scores")
    rare_word_stats = (
        join_lookup_table(
            symbol_scores.select("row_id", F.explode("rare_words").alias("token")),
            model.token_counts,
            "token",
        ).groupBy("row_id")
        # Sum as decimals so the result does not depend on row order.
        .agg(
            F.count("*").alias("known"),
            F.expr("sum(CAST(log10(count + 1) AS DECIMAL(18, 15))) AS logs"),
        )
    )
    n_seen_symbols = np.count_nonzero(np.delete(model.symbol_counts, _RARE_SYMBOL))
    rare_total = int(
        model.symbol_counts[_RARE_SYMBOL] + model.n_distinct - n_seen_symbols + 1
    )
    rare_log_counts = F.coalesce(F.col("logs").cast("double"), F.lit(0.0))
    score = (
        F.col("symbol_score")
        + rare_log_counts
        - F.col("n_rare") * F.log10(F.lit(rare_total))
    )
    log_unigram_total = F.log10(F.lit(model.n_tokens + model.n_distinct + 1))
    return symbol_scores.join(rare_word_stats, "row_id", "left").select(
        "carried.*",
        "n_tokens",
        F.expr("symbol_known + coalesce(known, 0) AS n_known"),
        (
            F.col("symbol_logs")
            + rare_log_counts
            - F.col("n_tokens") * log_unigram_total
        ).alias("unigram_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = lower_word_hashes(texts)
    return np.insert(hashes.view(np.int64), np.cumsum(counts), _END_TOKEN), counts + 1


def _encode_symbols(tokens: np.ndarray, vocabulary: pd.Index) -> np.ndarray:
    # Out-of-vocabulary words have index -1, which maps to the rare symbol.
    symbols = vocabulary.get_indexer(tokens) + _RARE_SYMBOL + 1
    symbols[tokens == _END_TOKEN] = _END_SYMBOL
    return symbols


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_chunk_tokens(chunk: pa.RecordBatch) -> dict:
        tokens, counts = np.unique(_tokenise(chunk["text"])[0], return_counts=True)
        return {"token": tokens, "count": counts}

    partial_counts = map_chunks(
        texts, count_chunk_tokens, "token long, count long", size=4 * CHUNK_BYTES
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _build_training_sequences(texts: DataFrame, vocabulary: pd.Index) -> DataFrame:
    def encode_chunk(chunk: pa.RecordBatch) -> dict:
        tokens, lengths = _tokenise(chunk["text"])
        split_indices = np.flatnonzero(positions(lengths) % _TRAINING_TOKENS == 0)[1:]
        return {
            "symbols": [
                part.tobytes()
                for part in np.split(
                    _encode_symbols(tokens, vocabulary).astype("<u2"), split_indices
                )
            ]
        }

    return map_chunks(texts, encode_chunk, "symbols binary")


def _compute_expected_counts(sequences: DataFrame, hmm: HiddenMarkov) -> np.ndarray:
    def accumulate_counts(chunk: pa.RecordBatch, counts: np.ndarray) -> None:
        encoded = chunk["symbols"].to_pylist()
        lengths = np.array([len(sequence) // 2 for sequence in encoded])
        hmm.add_expected_counts(
            np.frombuffer(b"".join(encoded), "<u2"), lengths, counts
        )

    return sum_over_chunks(
        sequences,
        accumulate_counts,
        hmm.counts_shape,
        payload="symbols",
        size=CHUNK_BYTES // 2,
    )


def _score_symbols(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the partial scores of each text that do not depend on the counts of its `rare_words`."""
    vocabulary = model.frequent
    symbol_counts = model.symbol_counts
    hmm = model.chain

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        tokens, lengths = _tokenise(chunk["text"])
        symbols = _encode_symbols(tokens, vocabulary)
        offsets = start_offsets(lengths)
        is_rare = symbols == _RARE_SYMBOL
        counts = np.where(is_rare, 0, symbol_counts[symbols])
        n_rare = np.add.reduceat(is_rare, offsets, dtype=np.int64)
        return {
            "n_tokens": lengths,
            "n_rare": n_rare,
            "rare_words": to_list_array(tokens[is_rare], n_rare),
            "symbol_known": np.add.reduceat(counts > 0, offsets, dtype=np.int64),
            "symbol_logs": np.add.reduceat(np.log10(counts + 1), offsets),
            "symbol_score": hmm.log10_likelihood(symbols, lengths),
        }

    schema = """n_tokens long, n_rare long, rare_words array<long>,
        symbol_known long, symbol_logs double, symbol_score double"""
    return map_chunks(
        texts, score_chunk, schema, carry=["carried"], size=4 * CHUNK_BYTES
    )
