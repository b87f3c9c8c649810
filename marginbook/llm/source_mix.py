"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of documents, reshuffled every epoch. An entry's virtual finish time is its source's
cumulative word count divided by the source's weight. Entries are range-sorted by finish time and truncated
at the budget. Every prefix of the mix therefore approximates the weights, and an exhausted source's
shortfall is redistributed to the others by weight. Both running totals are computed over range
partitions, so a large source is spread across many tasks.

Null or blank texts have size 0 and are never selected. Documents are never split, so a source can miss its
target by about one document. A null source is treated like any other, and sources without a positive weight
contribute nothing. Duplicate rows and rows with null ids count as separate documents. Finish time ties are
broken by source order. The mix is deterministic for a given input and seed, and empty input gives an empty mix.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.llm.corpus import WORD, doc_key, with_doc_key
from marginbook.llm.staging import join_lookup_table, materialise, materialise_result
from marginbook.operators.ordered import (
    over_preceding,
    over_group,
    add_running_aggregates,
    add_running_aggregates_by_range,
)


class SourceMix(NamedTuple):
    """A mix schedule with per-source and per-document statistics.

    `schedule`: each selected entry's `doc_key`, `source`, `epoch`, `size`, `finish` time and `position` in words.
    `sources`: each `source` with its `weight`, `source_size` and `target`.
    `documents`: each input row's `doc_id`, `source`, `size`, `source_size`, `target`, `n_copies` and `taken`.
    """

    schedule: DataFrame
    sources: DataFrame
    documents: DataFrame


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    sources = materialise(docs.select("source").distinct(), "sources")
    ranked = add_running_aggregates(
        sources, [], [F.asc_nulls_last("source")], rank=over_preceding("sum", "1")
    )
    weight_index = F.coalesce("rank", F.lit(0)) % len(weights)
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> SourceMix:
    """Build a mix of up to `budget` words, selecting each row at most `max_epochs` times.

    `budget` defaults to the total word count of `docs`. `weights` has `source` and `weight` columns.
    Multiple weights for the same source are summed.
    """
    if max_epochs < 1:
        raise ValueError(f"max_epochs must be at least 1, got {max_epochs}")
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    doc_sizes = docs.select(
        F.monotonically_increasing_id().alias("row_id"),
        doc_key(),
        _source_join_key(),
        word_count.alias("size"),
    )
    doc_sizes = materialise(doc_sizes, "document-sizes")
    if budget is None:
        budget = doc_sizes.agg(F.sum("size")).first()[0] or 0
    sources = materialise(
        _compute_source_targets(doc_sizes, weights, budget, max_epochs),
        "source-targets",
    )
    doc_sizes = join_lookup_table(doc_sizes, sources, "queue").withColumn(
        "source", F.col("queue.source")
    )

    schedule = materialise_result(
        docs.sparkSession,
        lambda: _schedule_within_budget(doc_sizes, budget, max_epochs, seed),
        "mix-schedule",
    )
    copy_counts = schedule.groupBy("row_id").agg(F.count("*").alias("n_copies"))
    documents = doc_sizes.join(copy_counts, "row_id", "left").fillna({"n_copies": 0})
    return SourceMix(
        schedule.select("doc_key", "source", "epoch", "size", "finish", "position"),
        sources.select("queue.source", "weight", "source_size", "target"),
        documents.selectExpr(
            "doc_key.doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "n_copies",
            "n_copies * size AS taken",
        ),
    )


def apply_source_mix(docs: DataFrame, mix: SourceMix) -> DataFrame:
    """Return the rows of `docs` with all columns, ordered and repeated according to the mix schedule."""
    unique_docs = (
        with_doc_key(docs)
        .withColumn("queue", F.struct("row.source"))
        .dropDuplicates(["doc_key", "queue"])
    )
    entries = mix.schedule.select("doc_key", _source_join_key(), "position")
    return (
        join_lookup_table(entries, unique_docs, ["doc_key", "queue"])
        .orderBy("position")
        .select("row.*")
    )


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct("source").alias("queue")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count, ignoring document boundaries, and its queue's word offset."""
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = source_sizes.join(source_weights, "queue", "left").fillna({"weight": 0.0})
    sources = sources.withColumn(
        "supply", F.expr(f"if(weight > 0, source_size * {max_epochs}, 0)")
    )
    sources = add_running_aggregates(
        materialise(sources, "source-sizes"),
        [],
        ["queue"],
        words_before=over_preceding("sum", "supply"),
    )
    running_totals = add_running_aggregates(
        sources,
        [],
        [F.try_divide("supply", "weight"), "queue"],
        supplied=over_preceding("sum", "supply"),
        weight_gone=over_preceding("sum", "weight"),
        all_weight=over_group("sum", "weight"),
    )
    # Each candidate end time assumes all preceding sources are exhausted. The budget runs out at the maximum.
    end_time_expr = f"try_divide({budget} - coalesce(supplied, 0), all_weight - coalesce(weight_gone, 0))"
    with_end_time = add_running_aggregates(
        running_totals, [], ["queue"], end_time=over_group("max", end_time_expr)
    )
    return with_end_time.selectExpr(
        "queue",
        "weight",
        "source_size",
        "coalesce(words_before, 0) AS words_before",
        "least(CAST(supply AS DOUBLE), weight * end_time) AS target",
    )


def _schedule_within_budget(
    doc_sizes: DataFrame, budget: int, max_epochs: int, seed: int
) -> DataFrame:
    """Select entries in finish time order up to the budget, adding each entry's word offset as `position`."""
    entries = _with_finish_times(
        doc_sizes.filter("size > 0 AND weight > 0"), max_epochs, seed
    )
    schedule = add_running_aggregates_by_range(
        entries, ["finish", "queued"], position=over_preceding("sum", "size")
    ).fillna({"position": 0})
    return schedule.filter(F.col("position") + F.col("size") <= budget)


def _with_finish_times(doc_sizes: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    """Compute a virtual finish time per row and epoch. Queues are concatenated to share one running total."""
    entries = (
        doc_sizes.select("row_id", "doc_key", "queue", "size", "weight", "words_before")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc_key"))
    )
    sort_cols = ["queue", "epoch", "draw", "doc_key", "row_id"]
    with_offsets = add_running_aggregates_by_range(
        entries, sort_cols, queued=over_preceding("sum", "size")
    ).fillna({"queued": 0})
    finish_expr = "(queued - words_before + size) / weight AS finish"
    finish_times = with_offsets.selectExpr(
        "row_id", "doc_key", "queue.source", "epoch", "size", "queued", finish_expr
    )
    return materialise(finish_times, "finish-times")
