"""Nearest-centroid language identification with multiple centroids per language.

Each text is an L2-normalised TF-IDF vector of hashed character n-grams of length one to three, with
anything between words collapsed to one space. Each language's vectors are clustered with spherical
k-means, so different scripts, registers and types of noise get separate centroids.

Texts are never truncated. A text that is null or has no letters is labelled `und`, scores 0 and is
rejected. Unlabelled rows are excluded from training. Duplicate rows are counted and classified
individually. Ties in cosine similarity go to the language that sorts first. A model trained on empty
input predicts `und` and, since it cannot compute a distance, rejects only texts without letters.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.llm.batches import (
    CHUNK_BYTES,
    split_list_array,
    map_chunks,
    sum_over_chunks,
)
from marginbook.llm.ragged import sequence_ids, run_starts, start_offsets
from marginbook.llm.sampling import sample_per_class
from marginbook.llm.words import FIRST_LETTER, fold_letters

UNDETERMINED = "und"

_BUCKET_BITS = 15
_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MIN_TEXTS_PER_CENTROID = 25
_KMEANS_ITERATIONS = 8
# Each letter expands to several n-grams, so use small chunks that fit in the CPU cache.
_CHUNK_BYTES = CHUNK_BYTES // 8


class _SparseVector(NamedTuple):
    buckets: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class LanguageCentroids:
    """Fitted model. `centroids` has one unit-norm column per `languages` entry and one row per `idf` entry."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray


def fit_language_centroids(
    docs: DataFrame,
    centroids_per_language: int = 4,
    texts_per_language: int = 2000,
    max_languages: int = 512,
) -> LanguageCentroids:
    """Fit on `text` and `lang`, using all labelled rows for IDF and `texts_per_language` samples for centroids.

    The whole model is sent to every task, at 128 kB per centroid. Raises `ValueError` if `lang` has more than
    `max_languages` distinct values, for example because the column does not contain language labels.
    """
    if (n_languages := docs.agg(F.count_distinct("lang")).first()[0]) > max_languages:
        raise ValueError(
            f"lang has {n_languages} values, but max_languages is {max_languages}"
        )
    labelled = docs.select("text", "lang").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    idf = _compute_idf(labelled.select("text"))

    def vectorise(chunk: pa.RecordBatch) -> dict:
        buckets, weights = zip(*_build_tfidf_vectors(chunk["text"], idf), strict=True)
        return {"buckets": buckets, "weights": weights}

    def fit_centroids(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("draw")
        vectors = list(
            map(
                _SparseVector,
                split_list_array(sample["buckets"]),
                split_list_array(sample["weights"]),
            )
        )
        n_clusters = min(
            centroids_per_language, max(1, len(vectors) // _MIN_TEXTS_PER_CENTROID)
        )
        return pa.table(
            {
                "lang": sample["lang"][:1],
                "centroids": [_fit_spherical_kmeans(vectors, n_clusters).ravel()],
            }
        )

    sample = sample_per_class(labelled, "lang", texts_per_language)
    schema = "buckets array<long>, weights array<float>"
    vectors = map_chunks(
        sample, vectorise, schema, carry=["lang", "draw"], size=_CHUNK_BYTES
    )
    fitted = vectors.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, centroids array<float>"
    )
    fitted = fitted.toArrow().sort_by("lang")
    blocks = [
        values.reshape(_BUCKETS, -1) for values in split_list_array(fitted["centroids"])
    ]
    languages = [
        lang
        for lang, block in zip(fitted["lang"].to_pylist(), blocks, strict=True)
        for _ in block.T
    ]
    return LanguageCentroids(
        languages, idf, np.hstack([np.zeros((_BUCKETS, 0), np.float32), *blocks])
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageCentroids,
    max_distance: float = 0.65,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `carry` columns, `lang_pred`, `score` (cosine similarity), `distance` and `rejected` per row.

    Short texts have low similarity to every centroid, so `distance` is the relative gap, from 0 to 1,
    between the score and the maximum possible for a text with the same number of distinct n-grams. Texts
    above `max_distance` are rejected as an unknown language; `lang_pred` still holds the nearest match.
    """
    max_similarities = np.sqrt(
        np.cumsum(-np.sort(-(model.centroids**2), axis=0), axis=0)
    )

    def predict_language(vector: _SparseVector) -> tuple[str, float, float, bool]:
        if not (len(vector.buckets) and model.languages):
            return UNDETERMINED, 0.0, 1.0, len(vector.buckets) == 0
        similarities = _cosine_similarities(vector, model.centroids)
        best = similarities.argmax()
        distance = max(
            0.0,
            1
            - float(
                similarities[best] / max_similarities[len(vector.buckets) - 1, best]
            ),
        )
        return (
            model.languages[best],
            min(1.0, float(similarities[best])),
            distance,
            distance > max_distance,
        )

    def classify(chunk: pa.RecordBatch) -> dict:
        columns = zip(
            *map(predict_language, _build_tfidf_vectors(chunk["text"], model.idf)),
            strict=True,
        )
        return dict(
            zip(("lang_pred", "score", "distance", "rejected"), columns, strict=True)
        )

    schema = "lang_pred string, score double, distance double, rejected boolean"
    texts = docs.select(*dict.fromkeys([*carry, "text"]))
    return map_chunks(texts, classify, schema, carry=carry, size=_CHUNK_BYTES)


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash bucket and count of each distinct n-gram per text, sorted by text index."""
    code_points, lengths = fold_letters(texts)
    is_letter = code_points >= FIRST_LETTER
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[start_offsets(lengths)] = True
    text_prefixes = (sequence_ids(lengths).astype(np.uint32) << _BUCKET_BITS)[keep_mask]
    is_letter = is_letter[keep_mask]
    code_points = np.where(is_letter, code_points[keep_mask], np.uint32(ord(" ")))
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    ngram_keys = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[offset:]
        ) * _HASH_MULTIPLIER
        is_valid = (
            text_prefixes[:-offset] == text_prefixes[offset:] if offset else is_letter
        )
        ngram_keys.append(
            (text_prefixes[offset:] | hashes >> (32 - _BUCKET_BITS))[is_valid]
        )
    ngrams = np.sort(np.concatenate(ngram_keys))
    starts = run_starts(ngrams)
    distinct = ngrams[starts].astype(np.int64)
    return (
        distinct >> _BUCKET_BITS,
        distinct & (_BUCKETS - 1),
        np.diff(starts, append=len(ngrams)),
    )


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def accumulate_counts(chunk: pa.RecordBatch, counts: np.ndarray) -> None:
        counts[0, :-1] += np.bincount(
            _count_ngrams(chunk["text"])[1], minlength=_BUCKETS
        )
        counts[0, -1] += len(chunk)

    (counts,) = sum_over_chunks(
        texts, accumulate_counts, (1, _BUCKETS + 1), size=_CHUNK_BYTES
    )
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _build_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> list[_SparseVector]:
    text_indices, buckets, counts = _count_ngrams(texts)
    weights = (1 + np.log(counts.astype(np.float32))) * idf[buckets]
    weights /= np.sqrt(np.bincount(text_indices, weights**2))[text_indices]
    split_indices = np.searchsorted(text_indices, np.arange(1, len(texts)))
    return list(
        map(
            _SparseVector,
            np.split(buckets, split_indices),
            np.split(weights, split_indices),
        )
    )


def _cosine_similarities(vector: _SparseVector, centroids: np.ndarray) -> np.ndarray:
    return vector.weights @ centroids.take(vector.buckets, axis=0)


def _fit_spherical_kmeans(vectors: list[_SparseVector], n_clusters: int) -> np.ndarray:
    """Return up to `n_clusters` unit-norm centroids as columns. `vectors` must be in random order."""
    assignments = np.arange(len(vectors)) % n_clusters
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((n_clusters, _BUCKETS), np.float32)
        for vector, cluster in zip(vectors, assignments, strict=True):
            sums[cluster, vector.buckets] += vector.weights
        sums = sums[sums.any(axis=1)]
        centroids = np.ascontiguousarray(sums.T / np.linalg.norm(sums, axis=1))
        assignments = [
            _cosine_similarities(vector, centroids).argmax() for vector in vectors
        ]
    return centroids
