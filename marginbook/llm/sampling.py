"""Size-limited stratified sampling of labelled texts for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.llm.staging import join_lookup_table, materialise
from marginbook.operators.skew import semi_join


def sample_labelled(
    docs: DataFrame, labels: DataFrame, label_col: str, ids_per_class: int = 5000
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for up to `ids_per_class` ids from each of classes 0 and 1.

    Ids are sampled before any text is read, so the corpus is scanned once and never shuffled, regardless of the
    number of labels. Ids with multiple labels use the maximum. Null ids and unmatched labels are ignored.
    """
    doc_labels = labels.groupBy("doc_id").agg(F.max(label_col).alias("label"))
    doc_labels = materialise(semi_join(doc_labels, docs, "doc_id"), "known-labels")
    negatives, positives = (
        doc_labels.filter(F.col("label") == value)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(ids_per_class)
        for value in (0, 1)
    )
    return materialise(
        docs.select("doc_id", "text").join(
            F.broadcast(negatives.union(positives)), "doc_id"
        ),
        "labelled-texts",
    )


def sample_per_class(
    labelled_docs: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Sample up to `sample_size` distinct texts per value of `label_col`, with a pseudorandom sort key `draw`.

    Selection depends only on the texts, and duplicate texts count once.
    """
    hashed_docs = labelled_docs.select(
        label_col, "text", F.xxhash64("text").alias("draw")
    )
    hashes = materialise(hashed_docs.select(label_col, "draw").distinct(), "draws")
    # Downsample each class to about twice the sample size before collect_list.
    candidates = join_lookup_table(
        hashes, materialise(hashes.groupBy(label_col).count(), "class-sizes"), label_col
    ).filter(f"pmod(draw, count) < {2 * sample_size + 100}")
    bottom_k = candidates.groupBy(label_col).agg(
        F.slice(F.sort_array(F.collect_list("draw")), 1, sample_size).alias("draws")
    )
    sampled_keys = materialise(
        bottom_k.select(label_col, F.explode("draws").alias("draw")), "sample-draws"
    )
    return join_lookup_table(
        hashed_docs, sampled_keys, [label_col, "draw"], "left_semi"
    ).dropDuplicates([label_col, "draw"])
