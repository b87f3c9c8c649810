"""Pipeline that converts raw documents into token shards in training order.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
return the `documents` schema; extra input columns are ignored. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from marginbook.llm.corpus import DOCUMENT_COLUMNS, Corpus
from marginbook.llm.decontamination import drop_contaminated
from marginbook.llm.jaccard_join import drop_near_duplicates
from marginbook.llm.language_id import fit_language_centroids, identify_languages
from marginbook.llm.queries import SOURCE_WEIGHTS
from marginbook.llm.source_mix import (
    assign_round_robin_weights,
    mix_sources,
    apply_source_mix,
)
from marginbook.llm.staging import low_disk_writes
from marginbook.llm.token_shards import describe_shards, write_token_shards
from marginbook.runtime.filesystem import literal
from marginbook.runtime.scratch import create_scratch_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text is null, has no letters or is far from every language centroid fitted on `lang`.

    Other rows are unchanged, including duplicates and rows with a null id or language.
    """
    classified = identify_languages(
        docs, fit_language_centroids(docs), carry=DOCUMENT_COLUMNS
    )
    return classified.filter("NOT rejected").select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates at a Jaccard similarity threshold of 0.8 on five-word shingles.

    Each cluster keeps its smallest id (nulls last), and exact duplicate rows are kept once.
    Null and blank texts match nothing and are retained.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, similarity=0.8
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Null and blank texts are retained."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), Corpus(spark, sf_dir).benchmark
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with round-robin weights of 5, 2 and 1, using the input word count as the budget.

    Each row is sampled at most three times. A null source sorts last. Null and blank texts have no words
    and are dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return apply_source_mix(
        docs, mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    )


def write_training_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token shards and return per-sequence metadata.

    Null text is treated as empty. If `folder` is omitted, the shards go to a scratch folder that exists
    for the lifetime of the application.
    """
    folder = folder or f"{create_scratch_folder(spark, 'training-shards')}/tokens"
    write_token_shards(docs, folder)
    return describe_shards(spark, folder)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_to_weights),
    ("token_shards", write_training_shards),
]


def run(spark: SparkSession, sf_dir: str, shard_folder: str | None = None) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing intermediate Parquet to the shared scratch folder."""
    docs = Corpus(spark, sf_dir).documents
    folder = create_scratch_folder(spark, "pipeline")
    *filter_stages, (_, write_shards) = STAGES
    for name, run_stage in filter_stages:
        with scratch_scope(), low_disk_writes(spark):
            run_stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(literal(f"{folder}/{name}"))
    return write_shards(spark, docs, sf_dir, shard_folder)
