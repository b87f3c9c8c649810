"""Detect duplicate orders with different keys using probabilistic record linkage.

1. Compute a MinHash signature of each record's line items, in the same aggregation as its totals.
2. Assign records to blocks using several blocking keys: all products and quantities, with or without
   price, seller and channel, or a few line items sampled by hash. Within a block, compare each record
   with its predecessor in time, so n duplicates produce n - 1 pairs. An intervening order only masks the
   original if it is just as similar to the duplicate, in which case it is the better candidate.
3. Express each time gap as the number of the block's records expected to fall within it by chance,
   since a short gap is weak evidence in a high-volume block.
4. Estimate agreement probabilities from pairs that share a key, which are known duplicates. Then
   classify pairs with different keys as matches or non-matches with a Fellegi-Sunter mixture model,
   fitted by expectation maximisation over the few distinct agreement patterns.

Each record belongs to many blocks, so blocking shuffles little more than its id and timestamp. Comparison
fields are joined after the pairs are deduplicated, and the full features are output only for reported pairs.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.times import SECONDS_PER_DAY, cast_to_date
from marginbook.operators.ordered import (
    over_preceding,
    over_group,
    add_running_aggregates,
)
from marginbook.operators.skew import estimate_salt_buckets, lookup_join, semi_join
from marginbook.operators.summary import join_item_totals
from marginbook.runtime.scratch import is_small, stage, pin_partitions

# One byte of each hash is packed into a 64-bit signature.
_NUM_CONTENT_HASHES = 8
# Each hash samples one line item per record, including its price, as a blocking key for near-duplicates.
_NUM_LINE_HASHES = 3

_CONTENT_MINHASHES = {
    f"content_{i}": f"min(xxhash64({i}, sku, qty))" for i in range(_NUM_CONTENT_HASHES)
}
_LINE_MINHASHES = {
    f"pick_{i}": f"min(xxhash64({i}, sku, qty, revenue))"
    for i in range(_NUM_LINE_HASHES)
}
# Compact representation of every comparison field except the timestamp.
_COMPARISON_FIELDS = """xxhash64(external_id) AS key, signature, double(revenue) AS revenue, seller_id, lines,
             hash(channel) AS channel"""

# Each key defines a family of blocks. The first has one block per refinement; the others have a single block.
_BLOCKING_KEYS = [
    list(_CONTENT_MINHASHES),
    *[[line_hash, "seller_id"] for line_hash in _LINE_MINHASHES],
    *[
        list(_CONTENT_MINHASHES)[i : i + 3]
        for i in range(0, _NUM_CONTENT_HASHES - 2, 2)
    ],
]
_BLOCKING_REFINEMENTS = [
    [],
    ["revenue"],
    ["seller_id"],
    ["revenue", "seller_id"],
    ["revenue", "seller_id", "channel"],
]

_EQUAL_BYTES = [
    f"int((shiftright(this.signature ^ other.signature, {8 * i}) & 255) = 0)"
    for i in range(_NUM_CONTENT_HASHES)
]
_COMPARISON_FEATURES = {
    "seconds_apart": "bigint(this.date - other.date)",
    "line_similarity": f"({' + '.join(_EQUAL_BYTES)}) / {_NUM_CONTENT_HASHES}",
    "same_totals": "this.lines = other.lines AND this.revenue = other.revenue",
    "revenue_gap": "coalesce(try_divide(abs(this.revenue - other.revenue), abs(other.revenue)), 1D)",
    "same_seller": "this.seller_id = other.seller_id",
    "same_channel": "this.channel = other.channel",
}

# Agreement levels for each comparison, from 0 (strongest) to 2 (weakest).
_CHANCE_LIMITS = (0.02, 0.2)
_AGREEMENT_LEVELS = {
    "time_level": " + ".join(
        f"int(chance_records > {limit})" for limit in _CHANCE_LIMITS
    ),
    "lines_level": """CASE WHEN line_similarity = 1 AND same_totals THEN 0
                           WHEN line_similarity = 1 THEN if(revenue_gap <= 0.02, 1, 2)
                           ELSE if(line_similarity >= 0.6, 1, 2) END""",
    "seller_level": "CASE WHEN same_seller THEN 0 WHEN same_seller IS NULL THEN 1 ELSE 2 END",
    "channel_level": "if(same_channel, 0, 2)",
}
_NUM_LEVELS = 3
_EM_ITERATIONS = 200
# Manually re-entered orders differ more than resubmitted ones, so reserve this probability for
# partial agreement even if it never occurs among the known duplicates.
_ENTRY_ERROR_PROBABILITY = 0.1


def probable_duplicate_orders(
    records: DataFrame, items: DataFrame, min_probability: float = 0.5
) -> DataFrame:
    """Return likely duplicate pairs of records with different keys, along with their match `probability`.

    `id` is the later record and `original_id` is the record it appears to duplicate.
    """
    trading_days = records.select(cast_to_date("date")).distinct().count()
    profiles = _build_record_profiles(records, items)
    pairs = stage(
        _find_candidate_pairs(profiles, max(1, trading_days)), "candidate-pairs"
    )
    patterns = pairs.groupBy(*_AGREEMENT_LEVELS).agg(
        F.expr("count_if(same_key) AS known"),
        F.expr("count_if(NOT same_key) AS unknown"),
    )
    pattern_counts = (
        patterns.toArrow()
        .to_pandas()
        .sort_values(list(_AGREEMENT_LEVELS), ignore_index=True)
    )
    scores = pattern_counts[list(_AGREEMENT_LEVELS)].assign(
        probability=_estimate_match_probabilities(pattern_counts)
    )
    match_patterns = records.sparkSession.createDataFrame(pa.table(scores)).where(
        f"probability >= {min_probability}"
    )
    matches = lookup_join(
        pairs.where("NOT same_key"), match_patterns, list(_AGREEMENT_LEVELS)
    ).select("id", "original_id", "probability")
    return _with_comparison_features(stage(matches, "likely-pairs"), profiles)


def _build_record_profiles(records: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the blocking key hashes (`families`) and comparison fields for each record with line items."""
    minhash_aggs = [
        F.expr(f"{expression} AS {name}")
        for name, expression in (_CONTENT_MINHASHES | _LINE_MINHASHES).items()
    ]
    family_hashes = [
        f"xxhash64({i}, {', '.join(key)})" for i, key in enumerate(_BLOCKING_KEYS)
    ]
    signature = " | ".join(
        f"shiftleft({name} & 255, {8 * i})" for i, name in enumerate(_CONTENT_MINHASHES)
    )
    profiles = join_item_totals(records, items, *minhash_aggs).selectExpr(
        "order_id AS id",
        "external_id",
        "date",
        "channel",
        "seller_id",
        "items_count AS lines",
        "revenue",
        f"{signature} AS signature",
        f"struct({', '.join(family_hashes)}) AS families",
    )
    # Hashes do not compress, so every pass reuses the shuffle output of the totals instead of a staged copy.
    return profiles if is_small(profiles) else pin_partitions(profiles)


def _find_candidate_pairs(profiles: DataFrame, trading_days: int) -> DataFrame:
    """Return the distinct pairs of consecutive records in any block, with `same_key` and agreement levels."""
    records_per_second = f"block_size / {trading_days * SECONDS_PER_DAY}"
    # A record has at most one successor per block, so neither join key is skewed.
    pairs = (
        _pair_with_previous(profiles)
        .where("other IS NOT NULL")
        .withColumn(
            "chance_records",
            F.expr(f"{records_per_second} * {_COMPARISON_FEATURES['seconds_apart']}"),
        )
        .selectExpr(
            "this.id AS id",
            "other.id AS original_id",
            f"{_AGREEMENT_LEVELS['time_level']} AS time_level",
        )
        .repartition("original_id")
        .groupBy("original_id", "id")
        .agg(F.expr("min(time_level) AS time_level"))
    )
    attributes = profiles.selectExpr("id", f"struct({_COMPARISON_FIELDS}) AS traits")
    feature_cols = {
        name: F.expr(expression)
        for name, expression in _COMPARISON_FEATURES.items()
        if name != "seconds_apart"
    }
    level_exprs = [
        f"{level} AS {name}"
        for name, level in _AGREEMENT_LEVELS.items()
        if name != "time_level"
    ]
    comparisons = _join_pair_attributes(pairs, attributes).withColumns(feature_cols)
    return comparisons.selectExpr(
        *pairs.columns, "this.key = other.key AS same_key", *level_exprs
    ).distinct()


def _pair_with_previous(profiles: DataFrame) -> DataFrame:
    """Pair each record (`this`) with its predecessor (`other`) per block, as (date, id) structs with `block_size`."""
    memberships = profiles.selectExpr(
        "*", "posexplode(array(families.*)) AS (number, family)"
    ).selectExpr(
        "family",
        "date",
        "id",
        f"if(number = 0, struct({', '.join(_BLOCKING_REFINEMENTS[-1])}), NULL) AS details",
    )
    salt_buckets = estimate_salt_buckets(memberships, "family")
    non_skewed = (
        memberships if salt_buckets is None else memberships.where(salt_buckets == 1)
    )
    # All blocks of a non-skewed family share a partition, so each record is shuffled once per family.
    block_window = Window.partitionBy("family", "block").orderBy("date", "id")
    unbounded_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    record_struct = "struct(date, id)"
    with_previous = _assign_blocks(non_skewed.repartition("family")).withColumns(
        {
            "other": F.lag(F.expr(record_struct)).over(block_window),
            "block_size": F.count("*").over(unbounded_window),
        }
    )
    if salt_buckets is not None:
        skewed = _assign_blocks(memberships.where(salt_buckets > 1))
        aggregates = {
            "other": over_preceding("max", record_struct),
            "block_size": over_group("sum", "1"),
        }
        with_previous = with_previous.unionByName(
            add_running_aggregates(
                skewed, ["family", "block"], ["date", "id"], **aggregates
            )
        )
    return with_previous.selectExpr(f"{record_struct} AS this", "other", "block_size")


def _assign_blocks(memberships: DataFrame) -> DataFrame:
    keys = [
        [str(i), *[f"details.{name}" for name in names]]
        for i, names in enumerate(_BLOCKING_REFINEMENTS)
    ]
    block_hashes = ", ".join(f"xxhash64({', '.join(key)})" for key in keys)
    block_expr = (
        f"explode(if(details IS NULL, array(0L), array({block_hashes}))) AS block"
    )
    return memberships.selectExpr("family", block_expr, "date", "id")


def _join_pair_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join the attribute structs to `pairs`, as `this` for `id` and `other` for `original_id`."""
    # Renaming both sides the same way lets Spark reuse one shuffle of the attributes for both joins.
    other_attributes = attributes.toDF("other_id", "other")
    this_attributes = attributes.toDF("this_id", "this")
    return pairs.join(other_attributes, F.expr("original_id = other_id")).join(
        this_attributes, F.expr("id = this_id")
    )


def _with_comparison_features(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    attributes = profiles.selectExpr(
        "id", f"struct(external_id, date, {_COMPARISON_FIELDS}) AS traits"
    )
    matched_attributes = semi_join(
        attributes, pairs.selectExpr("explode(array(id, original_id)) AS id"), "id"
    )
    return _join_pair_attributes(pairs, matched_attributes).selectExpr(
        "id",
        "this.external_id AS external_id",
        "original_id",
        "other.external_id AS original_external_id",
        *[
            f"{expression} AS {name}"
            for name, expression in _COMPARISON_FEATURES.items()
        ],
        "probability",
    )


def _estimate_match_probabilities(pattern_counts: pd.DataFrame) -> np.ndarray:
    """Estimate, for each agreement pattern, the probability that a pair with different keys is a duplicate."""
    time_level, *content_levels = levels = (
        pattern_counts[list(_AGREEMENT_LEVELS)].to_numpy().T
    )
    known_counts = pattern_counts.known.to_numpy()
    unknown_counts = pattern_counts.unknown.to_numpy()

    # With no known duplicates, the prior assumes that duplicates agree closely.
    match_likelihood = _compute_likelihood(
        levels,
        known_counts,
        prior=np.array([1, 0.01, 0.01]),
        slip=_ENTRY_ERROR_PROBABILITY,
    )
    # Inter-arrival times of unrelated orders are exponential, which distinguishes non-matches from matches.
    nonmatch_time_likelihood = -np.diff(
        np.exp(-np.array([0, *_CHANCE_LIMITS, np.inf]))
    )[time_level]
    posterior = (levels == 0).all(axis=0).astype(float)
    for _ in range(_EM_ITERATIONS):
        match_rate = (unknown_counts @ posterior + 1) / (unknown_counts.sum() + 2)
        nonmatch_content_likelihood = _compute_likelihood(
            content_levels, unknown_counts * (1 - posterior), prior=np.ones(_NUM_LEVELS)
        )
        p_match = match_rate * match_likelihood
        p_nonmatch = (
            (1 - match_rate) * nonmatch_time_likelihood * nonmatch_content_likelihood
        )
        posterior = p_match / (p_match + p_nonmatch)
    return posterior


def _compute_likelihood(
    levels: Sequence[np.ndarray],
    pair_counts: np.ndarray,
    prior: np.ndarray,
    slip: float = 0,
) -> np.ndarray:
    """Compute each pattern's likelihood from the weighted `pair_counts`, assuming independent comparisons."""
    level_counts = [
        np.bincount(level, pair_counts, _NUM_LEVELS) + prior for level in levels
    ]
    level_probs = [
        (1 - slip) * counts / counts.sum() + [0, slip, 0] for counts in level_counts
    ]
    return np.prod(
        [probs[level] for probs, level in zip(level_probs, levels, strict=True)], axis=0
    )
