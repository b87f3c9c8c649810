"""Test the toxicity classifier on synthetic text. The insults and their obfuscations are made up for the tests."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from marginbook.llm.sampling import sample_labelled
from marginbook.llm.string_kernel import DEGREE, GAP_DECAY, Landmarks, split_sentences
from marginbook.llm.toxicity import fit_toxicity, score_toxicity
from tests.builders import make_df_from_columns, rows, sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, sort_rows, generate_text, words

INSULTS = ("numbskull", "dimwit", "blockhead")


def sentence(rng, *extra_words):
    tokens = [*words(rng, rng.randint(4, 10)), *extra_words]
    return " ".join(rng.sample(tokens, len(tokens))).capitalize() + "."


def make_labelled_docs(spark, examples):
    docs = documents(spark, [(None, text, label) for text, label in examples], "given")
    return docs.withColumn("label", docs.given.cast("int"))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    toxic = [(sentence(rng, insult), "1") for insult in INSULTS * 30]
    clean = [
        (sentence(rng, *rng.sample(["number", "block", "with", "head"], 1)), "0")
        for _ in range(300)
    ]
    invalid = [(None, "1"), ("?!", "0"), ("dimwit", None)]
    return fit_toxicity(
        make_labelled_docs(spark, toxic + clean + invalid + toxic[:1] * 200),
        landmarks=32,
    )


def test_kernel_matches_brute_force_subsequence_enumeration():
    def extract_features(word):
        padded, weights = f" {word} ", Counter()
        for a, b, c in combinations(range(len(padded)), 3):
            weights[padded[a] + padded[b] + padded[c]] += GAP_DECAY ** (c - a - 2) * (
                c - a <= 4
            )
        return Counter(
            {
                key: weight / math.hypot(*weights.values())
                for key, weight in weights.items()
            }
        )

    vocabulary = ["a", "banana", "bandana", "дуб", "dimwit", "dimxwit"]
    cosines = [
        [
            sum(w * extract_features(b)[key] for key, w in extract_features(a).items())
            for b in vocabulary
        ]
        for a in vocabulary
    ]
    encoded = [word.encode("utf-32-le") for word in vocabulary]
    landmarks = Landmarks(encoded)
    embeddings = landmarks.kernel(pa.array(encoded)) @ landmarks.whitening()
    assert embeddings @ embeddings.T == pytest.approx(
        np.power(cosines, DEGREE), abs=1e-5
    )


def test_split_sentences_normalizes_words_and_respects_document_boundaries():
    split = split_sentences(pa.array(["D.i*m-wit! so d i m w i t a\nb", None, "c d e"]))
    decoded = [
        word.decode("utf-32-le")
        for word in split.vocabulary.take(split.word).to_pylist()
    ]
    assert decoded == ["dimwit", "so", "dimwitab", "c", "d", "e"]
    assert (split.sentence.tolist(), split.text.tolist()) == (
        [0, 1, 1, 2, 2, 2],
        [0, 0, 2],
    )


def test_flags_obfuscated_insults_but_not_clean_sentences(spark, model):
    rng = random.Random(1)
    variants = [
        *INSULTS,
        "DIM-WIT!!",
        "n.u.m.b.s.k.u.l.l",
        "b l o c k h e a d",
        "numbxskull",
        "blockheead",
        "dimmwit",
    ]
    texts = [(1, sentence(rng, insult)) for insult in variants] + [
        (0, sentence(rng, "block")) for _ in range(100)
    ]
    scores = rows(score_toxicity(documents(spark, texts), model))
    assert min(score for is_toxic, score in scores if is_toxic) >= 0.7
    assert max(score for is_toxic, score in scores if not is_toxic) < 0.3


def test_insults_at_end_of_long_text_increase_score(spark, model):
    rng = random.Random(2)
    long_text = " ".join(sentence(rng) for _ in range(10_000))
    texts = [long_text, f"{long_text} You dimwit. You numbskull. You blockhead."]
    (_, clean_score), (_, toxic_score) = sorted_rows(
        score_toxicity(documents(spark, enumerate(texts)), model)
    )
    assert clean_score < 0.3 and toxic_score > 0.5


def test_all_edge_case_rows_are_scored_and_blank_text_scores_zero(spark, model):
    scores = sorted_rows(score_toxicity(documents(spark, EDGE_CASE_ROWS), model))
    assert [row[:1] for row in scores] == sort_rows(row[:1] for row in EDGE_CASE_ROWS)
    assert scores[:3] == [(901, 0.0), (902, 0.0), (903, 0.0)] and scores[3] == scores[4]
    assert model.scores(pa.array([None, ""], pa.string())).tolist() == [0, 0]


@pytest.mark.parametrize(
    "labels", ["", "1", "01"], ids=["no label", "one class", "contradiction"]
)
def test_model_trained_on_degenerate_labels_flags_nothing(spark, labels):
    text = generate_text(random.Random(3), 5)
    degenerate_model = fit_toxicity(
        make_labelled_docs(spark, [(text, label) for label in labels])
    )
    assert 0 <= degenerate_model.scores(pa.array([text]))[0] < 0.7


@pytest.mark.usefixtures("as_if_large")
def test_labelled_texts_are_sampled_per_class_from_existing_documents(spark):
    docs = documents(spark, [*[(n, f"text {n}") for n in range(100)], *EDGE_CASE_ROWS])
    label_rows = [
        *[(n, 0) for n in range(900)],
        (7, 1),
        (901, 1),
        (904, 1),
        (None, 1),
        (905, None),
    ]
    labels = make_df_from_columns(
        spark,
        doc_id=[doc_id for doc_id, _ in label_rows],
        toxic=[toxic for _, toxic in label_rows],
    )
    sample = sample_labelled(docs, labels, "toxic", ids_per_class=10)
    assert sorted_rows(sample.filter("label = 1"), "doc_id") == [
        (7,),
        (901,),
        (904,),
        (904,),
    ]
    clean = rows(sample.filter("label = 0"), "doc_id", "text")
    assert len(clean) == 10 and all(text == f"text {doc_id}" for doc_id, text in clean)
