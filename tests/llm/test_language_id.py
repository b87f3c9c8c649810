"""Test language identification on synthetic languages, one of which is held out from training."""

import random

import pytest

from marginbook.llm.language_id import fit_language_centroids, identify_languages
from marginbook.llm.sampling import sample_per_class
from tests.builders import rows, sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, sort_rows, generate_text

KNOWN_LANGUAGES = ("east", "north", "south")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labelled_rows = [
        (n, generate_text(rng, 60, lang), lang)
        for n, lang in enumerate(KNOWN_LANGUAGES * 80)
    ]
    invalid_rows = [
        (None, None, "north"),
        (1, "123", "digits"),
        (2, generate_text(rng, 60, "west"), None),
    ]
    return fit_language_centroids(
        documents(spark, labelled_rows + invalid_rows, "lang"), texts_per_language=60
    )


def test_fits_multiple_centroids_per_language(model):
    assert model.languages == sorted(KNOWN_LANGUAGES * 2)


def test_identifies_known_languages_and_rejects_unknown_at_any_length(spark, model):
    rng = random.Random(1)
    texts = [
        (size, generate_text(rng, size, lang).upper(), lang)
        for lang in (*KNOWN_LANGUAGES, "west")
        for size in (3, 40, 50_000)
    ]
    for row in identify_languages(
        documents(spark, texts, "lang"), model, carry=["lang"]
    ).collect():
        assert row.rejected == (row.lang == "west")
        assert (
            row.lang_pred in KNOWN_LANGUAGES
            if row.rejected
            else row.lang_pred == row.lang
        )
        assert 0 <= row.score <= 1


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(2)
    text = f"{generate_text(rng, 300, 'north')} {generate_text(rng, 50_000, 'south')}"
    assert rows(
        identify_languages(documents(spark, [(1, text)]), model), "lang_pred"
    ) == [("south",)]


def test_preserves_all_rows_and_marks_texts_without_letters_undetermined(spark, model):
    cases = [*EDGE_CASE_ROWS, (906, "12 + ½ ²"), (907, "漢")]
    result = identify_languages(documents(spark, cases), model)
    assert sorted_rows(result, "doc_id") == sort_rows(row[:1] for row in cases)
    undetermined = sorted_rows(
        result.filter("lang_pred = 'und'"), "doc_id", "score", "rejected"
    )
    assert undetermined == [(doc_id, 0.0, True) for doc_id in (901, 902, 903, 906)]


def test_breaks_ties_alphabetically_by_language(spark):
    duplicate_docs = documents(
        spark, [(1, "same words", "zz"), (2, "same words", "aa")], "lang"
    )
    assert (
        rows(
            identify_languages(duplicate_docs, fit_language_centroids(duplicate_docs)),
            "lang_pred",
        )
        == [("aa",)] * 2
    )


def test_fit_raises_when_max_languages_is_exceeded(spark):
    docs = documents(
        spark, [(n, "some words", f"language {n}") for n in range(4)], "lang"
    )
    with pytest.raises(ValueError, match="4 values"):
        fit_language_centroids(docs, max_languages=3)


def test_empty_model_rejects_only_texts_without_letters(spark):
    empty_model = fit_language_centroids(documents(spark, [], "lang"))
    result = identify_languages(documents(spark, [(1, "word"), (2, None)]), empty_model)
    assert sorted_rows(result, "doc_id", "lang_pred", "rejected") == [
        (1, "und", False),
        (2, "und", True),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_sample_is_capped_per_class_and_deduplicated(spark):
    labelled_rows = [(n, f"text {n}", "large") for n in range(2000)] + [
        (n, "copy", "copied") for n in range(1000)
    ]
    sample = sample_per_class(documents(spark, labelled_rows, "lang"), "lang", 300)
    assert sorted_rows(sample.groupBy("lang").count()) == [
        ("copied", 1),
        ("large", 300),
    ]
