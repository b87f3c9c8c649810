"""Benchmark contamination detection with spaced seeds, using only DataFrame operations.

A document overlaps a benchmark item when `window` consecutive words align with at most `substitutions`
mismatches. Each mask hashes the words at its 1 positions and ignores those at its 0 positions.
The masks are lossless: wherever the mismatches fall in a window, some mask placement avoids them. Joining
on the hashes therefore finds every overlap, and each candidate is then verified against its context.

Words are lowercased sequences of letters and digits, so matching ignores punctuation and case. Items
shorter than the window must match exactly and in full. Items shorter than a mask are too generic and never
match, nor does null or blank text on either side. Long texts are not truncated. Duplicate rows each get
a result, duplicate items count once, and null IDs are preserved. If the benchmark is empty, no document
is flagged.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.llm.corpus import doc_key, with_doc_key, join_on_doc_key
from marginbook.llm.staging import join_lookup_table, materialise, materialise_result
from marginbook.operators.skew import fits_broadcast


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and equal-length seed masks, validated to detect every qualifying overlap."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110011", "11010111")

    def __post_init__(self) -> None:
        if {len(mask) for mask in self.masks} != {self.span}:
            raise ValueError("all masks must have the same length")
        shifts = range(self.window - self.span + 1)
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in shifts
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap whose words {mismatches} are substituted"
                )

    @property
    def span(self) -> int:
        return len(self.masks[0])

    @property
    def offsets(self) -> list[list[int]]:
        """The positions of the 1 bits in each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def margin(self) -> int:
        """The maximum number of words a window can extend beyond a seed it contains."""
        return self.window - self.span


DEFAULT_SEEDS = SpacedSeeds()


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """Return all overlapping windows: `doc_key`, `item_id`, `first_word` (0-based), `n_words` and `n_substituted`."""
    items = _explode_seeds(benchmark.select("item_id", _words()), seeds)
    item_seeds = items.select(
        "seed",
        "item_id",
        _seed_context(seeds).alias("item_context"),
        F.least(F.size("words"), F.lit(seeds.window)).alias("n_words"),
    )
    item_seeds = materialise(item_seeds.distinct(), "benchmark-seeds")
    matches = _find_seed_matches(
        docs, materialise(item_seeds.select("seed").distinct(), "seed-hashes"), seeds
    )

    # Deduplicate so that a passage shared by many documents is verified only once.
    passages = matches.select("passage", "seed", "context").distinct()
    verified = materialise(
        _verify_overlaps(join_lookup_table(passages, item_seeds, "seed"), seeds),
        "verified-passages",
    )
    windows = join_lookup_table(matches, verified, "passage").withColumn(
        "first_word", F.expr("position + shift")
    )
    return windows.groupBy("doc_key", "item_id", "first_word", "n_words").agg(
        F.min("n_substituted").alias("n_substituted")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the sorted matching `item_ids` and `n_overlap_words` for each input row."""
    overlap_words = find_benchmark_overlaps(docs, benchmark, seeds).selectExpr(
        "doc_key",
        "item_id",
        "explode(sequence(first_word, first_word + n_words - 1)) AS word",
    )
    overlap_stats = overlap_words.groupBy("doc_key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.count_distinct("word").alias("words"),
    )
    return join_on_doc_key(
        docs.select(doc_key()), materialise(overlap_stats, "contamination"), "left"
    ).selectExpr(
        "doc_key.doc_id",
        "words IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(words, 0) AS n_overlap_words",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """Drop rows that overlap the benchmark, preserving all input columns."""
    contaminated_keys = materialise_result(
        docs.sparkSession,
        lambda: find_benchmark_overlaps(docs, benchmark, seeds)
        .select("doc_key")
        .distinct(),
        "tainted",
    )
    return join_on_doc_key(with_doc_key(docs), contaminated_keys, "left_anti").select(
        "row.*"
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0).alias(
        "words"
    )


def _explode_seeds(tokenised: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Explode `words` into one row per mask and valid start `position`, with the masked hash as `seed`."""
    last_start = F.size("words") - seeds.span
    hashes = [
        F.xxhash64(
            F.lit(mask_index),
            *[F.col("words")[F.col("position") + offset] for offset in offsets],
        )
        for mask_index, offsets in enumerate(seeds.offsets)
    ]
    exploded = tokenised.withColumn(
        "position", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    return exploded.withColumn("seed", F.explode(F.array(*hashes)))


def _seed_context(seeds: SpacedSeeds) -> Column:
    """Return the words spanned by all windows containing the seed at `position`, null-padded at text boundaries."""
    return F.array(
        *[
            F.get("words", F.col("position") + offset)
            for offset in range(-seeds.margin, seeds.window)
        ]
    )


def _find_seed_matches(
    docs: DataFrame, benchmark_seeds: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return document seeds that also occur in the benchmark, with their `context` and its hash as `passage`."""
    texts = docs.select(doc_key(), "text")
    doc_seeds = _explode_seeds(texts.select("doc_key", _words()), seeds)
    # The benchmark does not grow with the corpus, so its hashes use the library's higher broadcast threshold.
    if fits_broadcast(doc_seeds, benchmark_seeds):
        matches = doc_seeds.join(F.broadcast(benchmark_seeds), "seed", "left_semi")
    else:
        matches = _join_document_words(
            join_lookup_table(
                doc_seeds.drop("words"), benchmark_seeds, "seed", "left_semi"
            ),
            texts,
        )
    matches = matches.withColumn("context", _seed_context(seeds))
    passage_hash = F.xxhash64("seed", F.array_join("context", " ", null_replacement=""))
    return materialise(
        matches.withColumn("passage", passage_hash).drop("words"), "hit-contexts"
    )


def _join_document_words(matches: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each document's `words` back to its matched seeds. The array is too large to shuffle with every seed."""
    matches_by_doc = matches.groupBy("doc_key").agg(
        F.collect_set(F.struct("position", "seed")).alias("hits")
    )
    candidates = join_on_doc_key(
        texts, materialise(matches_by_doc, "seed-hits")
    ).select("doc_key", _words(), "hits")
    return candidates.select("doc_key", "words", F.inline("hits"))


def _verify_overlaps(candidates: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return windows, by `shift` from the seed, where `context` matches `item_context` within the substitution limit."""
    # Penalise positions beyond the end of either text so that the window always exceeds the substitution limit.
    mismatch_expr = f"zip_with(context, item_context, (a, b) -> coalesce(CAST(a != b AS INT), {seeds.window}))"
    windows = candidates.selectExpr(
        "passage", "item_id", "n_words", f"{mismatch_expr} AS differs"
    ).selectExpr("*", f"explode(sequence({seeds.span} - n_words, 0)) AS shift")
    count_expr = f"aggregate(slice(differs, {seeds.margin} + shift + 1, n_words), 0, (sum, one) -> sum + one)"
    scored = windows.selectExpr(
        "passage", "item_id", "n_words", "shift", f"{count_expr} AS n_substituted"
    )
    return scored.filter(
        f"n_substituted <= if(n_words = {seeds.window}, {seeds.substitutions}, 0)"
    )
