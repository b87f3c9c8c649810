"""Score toxicity with a sentence-level string-kernel support vector machine (SVM).

The kernel (see `string_kernel`) uses a Nystroem approximation. Its landmarks are the words that best separate
toxic from clean texts, plus the clean words most similar to them. Labelled texts may be single sentences or
whole documents, so training uses multiple-instance learning (Andrews et al., 2002): all sentences of a clean
text are clean, the highest-scoring sentences of a toxic text are labelled toxic, and the labels are reassigned
as the classifier improves. Each sentence is augmented with a copy that has a noise character in every word.
A logistic regression then maps a text's pooled sentence margins to its score.

Null texts and texts without letters score 0. Long texts are not truncated. Unlabelled rows are excluded from
training. Duplicate texts are deduplicated for training but scored individually, and ids are ignored. Ties
between sentences go to the first. If either class has no training examples, every text scores 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.llm.batches import split_list_array, map_chunks
from marginbook.llm.linear_models import fit_logistic, fit_svm, sigmoid
from marginbook.llm.ragged import sequence_ids, positions
from marginbook.llm.sampling import sample_per_class
from marginbook.llm.staging import materialise
from marginbook.llm.string_kernel import (
    Landmarks,
    Sentences,
    obfuscate_words,
    split_sentences,
)
from marginbook.runtime.scratch import scratch_scope

_SVM_PENALTY = 1e-4
_POOLING_PENALTY = 1e-3
_RELABEL_ROUNDS = 2
_CLEAN_SENTENCES_PER_TEXT = 2
# A toxic text contributes one candidate per this many sentences, up to the maximum.
_TOXIC_SENTENCE_SPACING = 10
_MOST_TOXIC_SENTENCES = 8
# A candidate is kept as a toxic example if its margin reaches this quantile of the clean margins.
_CREDIBLE_QUANTILE = 0.9
_CANDIDATES_PER_LANDMARK = 16
_WORD_CACHE_SIZE = 200_000


class SentenceClassifier:
    """Sentence-level SVM with one weight per landmark. Caches word scores between calls."""

    def __init__(self, landmarks: Landmarks, weights: np.ndarray, bias: float) -> None:
        self.landmarks = landmarks
        self.weights = weights
        self.bias = bias
        self._words = pa.array([], pa.binary())
        self._scores = np.zeros(0)

    def margins(self, sentences: Sentences) -> np.ndarray:
        scores = self._word_scores(sentences.vocabulary)[sentences.word]
        return np.bincount(sentences.sentence, scores, len(sentences.text)) + self.bias

    def _word_scores(self, words: pa.BinaryArray) -> np.ndarray:
        word_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        scores = np.full(len(words), np.nan)
        scores[word_idx[word_idx >= 0]] = self._scores[word_idx >= 0]
        cache_misses = np.flatnonzero(np.isnan(scores))
        scores[cache_misses] = self.landmarks.kernel(
            words.take(cache_misses), self.weights
        )
        if len(self._words) < _WORD_CACHE_SIZE:
            self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
            self._scores = np.append(self._scores, scores[cache_misses])
        return scores


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence classifier and a logistic regression on its pooled margins. Both are None if untrained."""

    machine: SentenceClassifier | None = None
    pooling: tuple[np.ndarray, float] | None = None

    def scores(self, texts: pa.Array) -> np.ndarray:
        if self.machine is None:
            return np.zeros(len(texts))
        weights, bias = self.pooling
        return np.nan_to_num(
            sigmoid(_pool_margins(texts, self.machine) @ weights + bias)
        )


def fit_toxicity(
    labelled: DataFrame, landmarks: int = 256, texts_per_class: int = 2000
) -> ToxicityModel:
    """Fit a model on `text` and `label` (1 toxic, 0 clean), sampling at most `texts_per_class` per class."""
    valid_rows = labelled.filter(
        F.col("label").isin(0, 1) & F.col("text").rlike(r"\p{L}")
    )
    with scratch_scope():
        sample = materialise(
            sample_per_class(valid_rows, "label", texts_per_class), "toxicity-sample"
        )
        if sample.select("label").distinct().count() < 2:
            return ToxicityModel()
        classifier = _init_classifier(sample, landmarks)
        for _ in range(_RELABEL_ROUNDS):
            classifier = _refit_classifier(classifier, sample)
        return ToxicityModel(
            classifier,
            fit_logistic(
                *_collect_examples(_build_margin_examples(sample, classifier)),
                _POOLING_PENALTY,
            ),
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `carry` columns and a `score` from 0 (clean) to 1 (toxic) for each input row."""
    texts = docs.select(*dict.fromkeys([*carry, "text"]))
    return map_chunks(
        texts,
        lambda chunk: {"score": model.scores(chunk["text"])},
        "score double",
        carry=carry,
    )


def _init_classifier(sample: DataFrame, n_landmarks: int) -> SentenceClassifier:
    """Select the landmarks and initialise the weights of the toxic ones from their log-count ratios."""
    word_stats = materialise(_compute_word_stats(sample), "labelled-words")
    toxic_total, clean_total = word_stats.agg(F.sum("toxic"), F.sum("clean")).first()
    # Log ratio of a word's observed to expected frequency in toxic texts, smoothed for rare words.
    log_ratio = F.log(
        (F.col("toxic") + 1) / (F.col("clean") * (toxic_total / clean_total) + 2)
    )
    ranked = word_stats.withColumn("evidence", log_ratio).orderBy(
        (F.col("toxic") * F.col("evidence")).desc(), "word"
    )
    candidates = (
        ranked.limit(_CANDIDATES_PER_LANDMARK * n_landmarks)
        .repartition(1)
        .toArrow()
        .sort_by("word")
    )
    selected = _greedy_set_cover(candidates, n_landmarks - n_landmarks // 4)
    toxic_words = candidates["word"].take(selected).to_pylist()
    weights = np.maximum(candidates["evidence"].to_numpy()[selected], 0) ** 2
    toxic_landmarks = Landmarks(toxic_words)

    def compute_similarity(chunk: pa.RecordBatch) -> dict:
        return {"resemblance": toxic_landmarks.kernel(chunk["word"], weights)}

    clean_words = word_stats.filter(
        (F.col("clean") > 0) & ~F.col("word").isin(toxic_words)
    ).select("word", "clean")
    similarities = map_chunks(
        clean_words,
        compute_similarity,
        "resemblance double",
        carry=clean_words.columns,
        payload="word",
    )
    hard_negatives = similarities.orderBy(
        F.expr("resemblance * log1p(clean)").desc(), "word"
    ).take(n_landmarks // 4)
    landmarks = Landmarks(toxic_words + [bytes(row.word) for row in hard_negatives])
    return SentenceClassifier(
        landmarks, np.append(weights, np.zeros(len(hard_negatives))), 0.0
    )


def _compute_word_stats(sample: DataFrame) -> DataFrame:
    """Compute each word's `toxic` and `clean` document frequency, and list the `toxic_texts` containing it."""

    def extract_distinct_words(chunk: pa.RecordBatch) -> dict:
        sentences = split_sentences(chunk["text"])
        text_idx, word_idx = np.divmod(
            np.unique(sentences.text[sentences.sentence] << 32 | sentences.word),
            1 << 32,
        )
        return {
            "word": sentences.vocabulary.take(word_idx),
            **{name: chunk[name].take(text_idx) for name in ("label", "draw")},
        }

    return (
        map_chunks(sample, extract_distinct_words, "word binary, label long, draw long")
        .groupBy("word")
        .agg(
            F.expr("count_if(label = 0) AS clean"),
            F.expr("collect_list(if(label = 1, draw, NULL)) AS toxic_texts"),
        )
        .withColumn("toxic", F.size("toxic_texts"))
    )


def _greedy_set_cover(candidates: pa.Table, max_words: int) -> list[int]:
    """Greedily select words by their coverage of toxic texts, so no one kind of text dominates the landmarks."""
    log_ratio = candidates["evidence"].to_numpy()
    word_idx = sequence_ids(candidates["toxic"].to_numpy())
    text_ids, text_idx = np.unique(
        pc.list_flatten(candidates["toxic_texts"]).to_numpy(), return_inverse=True
    )
    uncovered_weights = np.ones(len(text_ids))
    selected = []
    for _ in range(max_words):
        gain = (
            np.bincount(word_idx, uncovered_weights[text_idx], len(log_ratio))
            * np.maximum(log_ratio + 0.1, 0) ** 2
        )
        gain[selected] = 0
        if selected and not gain.any():
            break
        selected.append(int(gain.argmax()))
        uncovered_weights[text_idx[word_idx == selected[-1]]] *= 0.8
    return selected


def _refit_classifier(
    classifier: SentenceClassifier, sample: DataFrame
) -> SentenceClassifier:
    examples, is_toxic = _collect_examples(_build_sentence_examples(sample, classifier))
    n_landmarks = len(classifier.weights)
    margins = examples[:, :n_landmarks] @ classifier.weights
    is_confident = ~is_toxic | (
        margins
        >= min(
            np.quantile(margins[~is_toxic], _CREDIBLE_QUANTILE), margins[is_toxic].max()
        )
    )
    whitening = classifier.landmarks.whitening()
    features = examples[is_confident].reshape(-1, n_landmarks) @ whitening.astype(
        np.float32
    )
    weights, bias = fit_svm(
        features, np.repeat(is_toxic[is_confident], 2), _SVM_PENALTY
    )
    return SentenceClassifier(classifier.landmarks, whitening @ weights, bias)


def _build_sentence_examples(
    sample: DataFrame, classifier: SentenceClassifier
) -> DataFrame:
    """Build original and obfuscated kernel features for each text's top-scoring sentences, with the text's label."""

    def featurise_top_sentences(chunk: pa.RecordBatch) -> dict:
        sentences = split_sentences(chunk["text"])
        sentence_counts = np.bincount(sentences.text, minlength=len(chunk))
        toxic_quota = np.minimum(
            1 + sentence_counts // _TOXIC_SENTENCE_SPACING, _MOST_TOXIC_SENTENCES
        )
        quota = np.where(
            chunk["label"].to_numpy() == 1, toxic_quota, _CLEAN_SENTENCES_PER_TEXT
        )
        ranked = np.lexsort((-classifier.margins(sentences), sentences.text))
        selected = np.sort(ranked[positions(sentence_counts) < quota[sentences.text]])
        features = np.zeros((len(selected), 2 * len(classifier.weights)), np.float32)
        word_positions = np.flatnonzero(np.isin(sentences.sentence, selected))
        for batch in np.array_split(word_positions, 1 + len(word_positions) // 4096):
            words = sentences.vocabulary.take(sentences.word[batch])
            kernel = np.hstack(
                [
                    classifier.landmarks.kernel(words),
                    classifier.landmarks.kernel(obfuscate_words(words)),
                ]
            )
            sentence_idx, sentence_starts = np.unique(
                sentences.sentence[batch], return_index=True
            )
            features[np.searchsorted(selected, sentence_idx)] += np.add.reduceat(
                kernel, sentence_starts
            )
        text_idx = sentences.text[selected]
        return {
            "label": chunk["label"].take(text_idx),
            "draw": chunk["draw"].take(text_idx),
            "features": list(features),
        }

    return map_chunks(
        sample, featurise_top_sentences, "label long, draw long, features array<float>"
    )


def _build_margin_examples(
    sample: DataFrame, classifier: SentenceClassifier
) -> DataFrame:
    def compute_pooled_features(chunk: pa.RecordBatch) -> dict:
        return {"features": list(_pool_margins(chunk["text"], classifier))}

    return map_chunks(
        sample,
        compute_pooled_features,
        "features array<double>",
        carry=["label", "draw"],
    )


def _collect_examples(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the feature matrix and labels to the driver. Each sampled text has only a few examples."""
    table = examples.toArrow().sort_by([("label", "ascending"), ("draw", "ascending")])
    return np.stack(split_list_array(table["features"])), table["label"].to_numpy() == 1


def _pool_margins(texts: pa.Array, classifier: SentenceClassifier) -> np.ndarray:
    """Pool sentence margins into max, sum and density features per text. Density is NaN for texts without words."""
    sentences = split_sentences(texts)
    sentence_scores = np.clip((classifier.margins(sentences) + 1) / 2, 0, 1) ** 2
    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, sentences.text, sentence_scores)
    total_scores = np.bincount(sentences.text, sentence_scores, len(texts))
    n_words = np.bincount(sentences.text[sentences.sentence], minlength=len(texts))
    per_hundred_words = (
        100 * total_scores / np.where(n_words > 0, np.maximum(n_words, 100), np.nan)
    )
    return np.column_stack(
        [max_scores, np.tanh(total_scores / 2), np.tanh(per_hundred_words)]
    )
