"""Queries that run each operator on a corpus directory, with DuckDB reference queries for what SQL can express.

Models are fitted with a fixed fraction of documents held out, flagged as `held_out` in the results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.llm.corpus import WORD, Corpus, with_labels
from marginbook.llm.decontamination import flag_contamination
from marginbook.llm.html_extraction import extract_articles, fit_block_labeller
from marginbook.llm.jaccard_join import cluster_near_duplicates
from marginbook.llm.language_id import fit_language_centroids, identify_languages
from marginbook.llm.language_model import fit_language_model, score_texts
from marginbook.llm.line_templates import drop_lines, find_recurring_lines
from marginbook.llm.quality import fit_likelihood_ratios, evaluate_quality
from marginbook.llm.sampling import sample_labelled
from marginbook.llm.source_mix import assign_round_robin_weights, mix_sources
from marginbook.llm.token_shards import describe_shards, write_token_shards
from marginbook.llm.toxicity import fit_toxicity, score_toxicity
from marginbook.runtime.scratch import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
TOXIC_SCORE = 0.7

_MARKED = ("doc_id", "held_out")

_WORDS_SQL = f"regexp_extract_all(coalesce(text, ''), '{WORD}')"
_LOWER_WORDS_SQL = _WORDS_SQL.replace(
    "text",
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return cluster_near_duplicates(
        Corpus(spark, data_dir).documents, shingle_words=4, similarity=0.85
    )


NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_LOWER_WORDS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[n:n + 3], ' ') FOR n IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 85 * (x.n_shingles + y.n_shingles - n)
),
reach AS (SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id, count(*) AS component_size
FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a hidden Markov model and a unigram baseline, both fitted on 6/7 of the corpus."""
    docs = Corpus(spark, data_dir).documents.withColumn("held_out", _in_fold(2, of=7))
    model = fit_language_model(docs.filter("NOT held_out"))
    return score_texts(docs, model, carry=_MARKED).select(
        *_MARKED,
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


# DuckDB has no CRC-32 function, so `documents` must already have a `held_out` column.
WORD_COUNT_SCORES_SQL = f"""
WITH tokens AS (SELECT doc_id, held_out, unnest(list_append({_LOWER_WORDS_SQL}, '')) AS token FROM documents),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id
"""


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards to the scratch folder and return a summary of each sequence."""
    output_dir = f"{create_scratch_folder(spark, 'training-shards')}/tokens"
    write_token_shards(Corpus(spark, data_dir).documents, output_dir)
    return describe_shards(spark, output_dir)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using centroids fitted on 4/5 of the corpus."""
    docs = Corpus(spark, data_dir).documents.withColumn("held_out", _in_fold(0, of=5))
    return identify_languages(
        docs, fit_language_centroids(docs.filter("NOT held_out")), carry=_MARKED
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    docs = Corpus(spark, data_dir).documents
    return drop_lines(docs, find_recurring_lines(docs).lines)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix with round-robin source weights of 5, 2 and 1."""
    docs = Corpus(spark, data_dir).documents
    mix = mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "n_copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained on labels from 2/3 of the corpus."""
    corpus = Corpus(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = fit_toxicity(
        sample_labelled(corpus.documents, corpus.labels.filter(~held_out), "toxic")
    )
    scores = score_toxicity(
        corpus.documents.withColumn("held_out", held_out), model, carry=_MARKED
    )
    return scores.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document's quality, using those labelled high quality as the trusted set."""
    corpus = Corpus(spark, data_dir)
    labelled_docs = with_labels(corpus.documents, corpus.labels, "quality")
    return evaluate_quality(
        corpus.documents,
        fit_likelihood_ratios(labelled_docs, trusted=F.col("label") == 1),
    )


QUALITY_RULE_COUNTS_SQL = f"""
WITH split AS (
    SELECT doc_id, {_WORDS_SQL} AS words, len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '{WORD}')] AS lines
    FROM documents
),
placed AS (SELECT doc_id, generate_subscripts(words, 1) AS n, unnest(words) AS word FROM split),
runs AS (
    SELECT doc_id, n, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS run
    FROM placed WINDOW reading AS (PARTITION BY doc_id ORDER BY n)
),
repeated AS (SELECT doc_id, n FROM runs QUALIFY count(run) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT DISTINCT doc_id, unnest([n, n + 1, n + 2]) FROM repeated),
repeats AS (SELECT doc_id, count(*) AS n FROM covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or near match of a benchmark passage."""
    corpus = Corpus(spark, data_dir)
    return flag_contamination(corpus.documents, corpus.benchmark)


# Two substitutions leave at least one of a window's three disjoint 4-grams intact, which anchors the alignment.
CONTAMINATED_WORDS_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark)
),
placed AS (
    SELECT is_item, id, len(words) AS size, generate_subscripts(words, 1) AS n, unnest(words) AS word FROM texts
),
runs AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY is_item, id ORDER BY n ROWS 3 PRECEDING) AS run FROM placed
),
alignments AS (
    SELECT DISTINCT doc.id AS doc_id, item.id AS item_id, doc.n - item.n AS shift
    FROM runs doc JOIN runs item USING (run) WHERE item.is_item AND NOT doc.is_item AND item.n >= 4
),
windows AS (
    SELECT doc_id, item_id, doc.n AS last_word, least(item.size, 13) AS width, count(*) OVER recent AS compared,
        count_if(doc.word != item.word) OVER recent AS changed
    FROM alignments
    JOIN placed item ON item.is_item AND item.id = item_id
    JOIN placed doc ON NOT doc.is_item AND doc.id = doc_id AND doc.n = item.n + shift
    WINDOW recent AS (PARTITION BY doc_id, item_id, shift ORDER BY item.n ROWS 12 PRECEDING)
),
covered AS (
    SELECT doc_id, item_id, unnest(range(last_word - width, last_word)) AS word
    FROM windows WHERE compared = width AND width >= 8 AND changed <= if(width = 13, 2, 0)
)
SELECT doc_id, count(DISTINCT item_id) AS n_items, count(DISTINCT word) AS n_overlap_words
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = Corpus(spark, data_dir).pages
    articles = extract_articles(pages, fit_block_labeller(pages))
    return articles.selectExpr(
        "page_id",
        "url",
        "text",
        "CAST(length(text) AS LONG) AS n_chars",
        "n_blocks",
        "n_kept",
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
