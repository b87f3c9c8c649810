"""Test the predefined jobs and the pipeline on the sample corpus, edge-case rows and empty tables."""

import html
import inspect
import random
import re
import zlib

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marginbook.llm import queries
from marginbook.llm.corpus import DOCUMENT_COLUMNS, Corpus
from marginbook.llm.staging import materialise
from tests.builders import make_df_from_columns, rows, sorted_rows
from tests.comparison import assert_matches_sql
from tests.llm.texts import CLASHING_COLUMNS, documents, generate_text

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__ and not name.startswith("_")
}


@pytest.fixture
def corpus(spark, sample_data):
    return Corpus(spark, str(sample_data / "sf0.01"))


@pytest.fixture(scope="module")
def empty_corpus(spark, sample_data, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "labels", "benchmark", "pages"):
        getattr(Corpus(spark, str(sample_data / "sf0.001")), name).limit(
            0
        ).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def assert_columns_match(result, query, **tables):
    """Assert that `result` matches a DuckDB query over `tables`, comparing only the query's columns."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        expected = connection.sql(query).order("doc_id").df()
    actual = result[expected.columns].sort_values("doc_id", ignore_index=True)
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-9)


@pytest.mark.parametrize(
    "job", [*JOBS.values(), corpus_pipeline.run], ids=[*JOBS, "pipeline"]
)
def test_empty_corpus_returns_empty_result(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_near_duplicate_classes_match_reference_sql(spark, corpus):
    classes = queries.near_duplicate_classes(spark, corpus.folder)
    assert_matches_sql(classes, corpus.folder, queries.NEAR_DUPLICATE_CLASSES_SQL)


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, corpus):
    scores = queries.language_model_scores(spark, corpus.folder).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in scores.doc_id
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (scores.score > scores.base_score)[scores.held_out].mean() > 0.95
    docs_with_split = corpus.documents.toPandas().merge(scores[["doc_id", "held_out"]])
    assert_columns_match(
        scores, queries.WORD_COUNT_SCORES_SQL, documents=docs_with_split
    )


def test_language_detection_has_high_held_out_accuracy_and_low_rejection_rate(
    spark, corpus
):
    result = (
        queries.document_languages(spark, corpus.folder)
        .join(corpus.documents, "doc_id")
        .toPandas()
    )
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.98
    assert result.rejected.mean() < 0.01


def test_held_out_toxic_documents_are_flagged(spark, sample_data):
    corpus = Corpus(spark, str(sample_data / "sf0.1"))
    result = (
        queries.toxicity_scores(spark, corpus.folder)
        .where("held_out")
        .join(corpus.labels, "doc_id")
        .toPandas()
    )
    flag_rates = result.groupby("toxic").predicted.mean()
    assert flag_rates[0] < 0.02 and flag_rates[1] > 0.85


def test_quality_verdicts_match_labels(spark, corpus):
    result = (
        queries.quality_verdicts(spark, corpus.folder)
        .join(corpus.labels, "doc_id")
        .toPandas()
    )
    assert (result.kept == (result.quality == 1))[~result.base_failed].mean() > 0.99


def test_quality_rule_counts_match_reference_sql(spark, corpus):
    verdicts = queries.quality_verdicts(spark, corpus.folder).toPandas()
    assert_columns_match(
        verdicts, queries.QUALITY_RULE_COUNTS_SQL, documents=corpus.documents.toArrow()
    )


def test_spaced_seeds_match_full_window_comparison(spark, corpus):
    flags = queries.benchmark_contamination(spark, corpus.folder).withColumn(
        "n_items", F.size("item_ids").cast("long")
    )
    tables = {
        "documents": corpus.documents.toArrow(),
        "benchmark": corpus.benchmark.toArrow(),
    }
    assert_columns_match(flags.toPandas(), queries.CONTAMINATED_WORDS_SQL, **tables)


def test_flags_all_benchmark_quotes_with_few_false_positives(spark, corpus):
    items = [" ".join(text.split()) for (text,) in rows(corpus.benchmark, "text")]
    texts = {
        doc_id: " ".join(text.split())
        for doc_id, text in rows(corpus.documents, "doc_id", "text")
    }
    expected = {
        (doc_id,)
        for doc_id, text in texts.items()
        if any(item in text for item in items)
    }
    flagged = set(
        rows(
            queries.benchmark_contamination(spark, corpus.folder).where("contaminated"),
            "doc_id",
        )
    )
    assert expected <= flagged and 0 < len(flagged) <= 1.2 * len(expected)


def test_extracted_page_text_matches_article_element(spark, corpus):
    def extract_article_text(markup):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    expected = [
        (page_id, url, extract_article_text(markup))
        for page_id, url, markup in sorted_rows(corpus.pages)
    ]
    extracted = sorted_rows(
        queries.page_articles(spark, corpus.folder), "page_id", "url", "text", "n_chars"
    )
    assert extracted == [(*row, len(row[2])) for row in expected]


def test_each_pipeline_stage_keeps_expected_edge_case_rows(spark, tmp_path):
    rng = random.Random(0)
    passage, original, duplicate, null_id_text = (
        generate_text(rng, size) for size in (20, 200, 50, 50)
    )
    make_df_from_columns(spark, item_id=[1], text=[passage]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    clean = [
        *[(n, generate_text(rng, 100)) for n in range(30)],
        (30, original),
        (31, duplicate),
        (32, generate_text(rng, 30_000)),
    ]
    unknown_language = [(40, None), (41, ""), (42, generate_text(rng, 100, "east"))]
    dirty = [
        (31, duplicate),
        (50, f"{original} more"),
        (None, original),
        (60, f"{generate_text(rng, 80)} {passage}"),
    ]
    corpus = [(*row, "north", None) for row in [*clean, (None, null_id_text), *dirty]]
    docs = documents(
        spark,
        corpus + [(*row, None, "web") for row in unknown_language],
        "lang",
        "source",
    )
    docs = docs.withColumn("n_chars", F.lit(None).cast("long"))

    ids_by_stage = []
    *filters, (_, write_shards) = corpus_pipeline.STAGES
    for name, run_stage in filters:
        docs = materialise(run_stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == list(DOCUMENT_COLUMNS)
        ids_by_stage.append([doc_id for (doc_id,) in sorted_rows(docs, "doc_id")])
        docs = docs.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))
    final_ids = [*range(33), None]
    assert ids_by_stage == [
        [*range(32), 31, 32, 50, 60, None, None],
        [*range(33), 60, None],
        final_ids,
        final_ids,
    ]
    sequences = rows(write_shards(spark, docs, str(tmp_path)), "doc_ids")
    assert {doc_id for (doc_ids,) in sequences for doc_id in doc_ids} == set(final_ids)


@pytest.mark.parametrize(
    ("apply", "kept"),
    [
        (corpus_pipeline.keep_one_of_each_group, [1, 2, 3, None]),
        (corpus_pipeline.keep_uncontaminated, [1, 1, 2, 3, None]),
        (corpus_pipeline.mix_to_weights, []),
    ],
)
def test_downstream_stages_handle_null_and_blank_text(spark, empty_corpus, apply, kept):
    blank_rows = [(1, None), (1, None), (2, None), (3, " "), (None, "")]
    docs = documents(
        spark,
        [(*row, None, None, None) for row in blank_rows],
        "lang",
        "source",
        "n_chars",
    )
    assert sorted_rows(apply(spark, docs, empty_corpus), "doc_id") == [
        (doc_id,) for doc_id in kept
    ]
