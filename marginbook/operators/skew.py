"""Skew-resistant joins for data where one key holds a large share of the rows.

Hot keys are common in order data: a placeholder order number, a standing wholesale order,
a product in every basket. They are detected by sampling, which affects only partitioning, never
the join result.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from marginbook.runtime.scratch import input_bytes, is_small, stage
from marginbook.runtime.session import (
    HOT_KEY_ROWS,
    SMALL_INPUT_BYTES,
    get_setting,
    get_shuffle_partitions,
)

Keys = str | Sequence[str]

# Expected number of sampled rows for a key exactly at the hot-key threshold.
_SAMPLE_HITS = 40
# Any key outside the top N holds under 0.025% of the rows and is joined without salting.
_MAX_HOT_KEYS = 4096
# Salt buckets are hashed to tasks, so several per task are needed to balance the load.
_MIN_SALT_BUCKETS = 256
_MAX_SALT_BUCKETS_PER_TASK = 4

# Broadcast a table of up to 10x the small-input threshold if that avoids shuffling at least
# 1000x as much data, e.g. a table with one row per file or split of a very large delivery.
_BROADCAST_LIMIT_MULTIPLIER = 10
_BROADCAST_SIZE_RATIO = 1000

# Each Bloom filter row is two 64-bit integers, and each key sets this many bits in a single row.
_BLOOM_ROW_BYTES = 16
_BLOOM_BITS_PER_KEY = 3

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def normalize_keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def estimate_salt_buckets(df: DataFrame, keys: Keys) -> Column | None:
    """Return an expression for each key's salt bucket count (1 unless hot), or None if no key is hot.

    Unless `df` is small, this triggers a Spark job to sample its key columns.
    """
    if is_small(df):
        return None
    hot_key_threshold = get_setting(df.sparkSession, HOT_KEY_ROWS)
    sample_threshold = min(_SAMPLE_HITS, hot_key_threshold)
    hash_expr = f"xxhash64({', '.join(normalize_keys(keys))})"
    hot_keys = (
        df.selectExpr(f"{hash_expr} AS digest")
        .sample(sample_threshold / hot_key_threshold, seed=0)
        .groupBy("digest")
        .agg(F.expr("count(*) AS hits"))
        .filter(f"hits >= {sample_threshold}")
        .orderBy(F.desc("hits"))
        .take(_MAX_HOT_KEYS)
    )
    if not hot_keys:
        return None

    # Round bucket counts up to powers of 16, so that each row is tested against only a few IN lists.
    max_buckets = _MAX_SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    hashes_by_bucket_count = defaultdict(list)
    for key in hot_keys:
        target_buckets = 16 ** math.ceil(math.log(key.hits / sample_threshold, 16))
        hashes_by_bucket_count[
            max(_MIN_SALT_BUCKETS, min(target_buckets, max_buckets))
        ].append(f"{key.digest}L")
    cases = [
        f"WHEN {hash_expr} IN ({', '.join(hashes)}) THEN {n}"
        for n, hashes in hashes_by_bucket_count.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have hot keys, to a lookup table with one or a few rows per key.

    `lookup_df` is broadcast if it is verified to be small enough. Otherwise hot keys are salted,
    and only their lookup rows are replicated.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, got {how!r}")
    keys = normalize_keys(on)
    if fits_broadcast(df, lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise TypeError(
            f"{keys} must have the same types on both sides, or they would hash differently"
        )

    if (salt_buckets := estimate_salt_buckets(df, keys)) is None:
        return df.join(lookup_df, keys, how)
    left = df.withColumn("_salt", F.pmod(_row_hash(df), salt_buckets))
    right = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
    )
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def semi_join(df: DataFrame, other_df: DataFrame, on: Keys) -> DataFrame:
    """Return the rows of `df` whose join key exists in `other_df`. Either side may have hot keys."""
    keys = normalize_keys(on)
    distinct_keys = other_df.select(*keys).distinct()
    return lookup_join(
        prefilter_by_keys(df, other_df, keys), distinct_keys, keys, "left_semi"
    ).select(*df.columns)


def anti_join(df: DataFrame, other_df: DataFrame, on: Keys) -> DataFrame:
    """Return the rows of `df` whose join key does not exist in `other_df`. Either side may have hot keys."""
    keys = normalize_keys(on)
    distinct_keys = other_df.select(*keys).distinct()
    if (bloom_filter := _build_bloom_filter(df, other_df, keys)) is None:
        return lookup_join(df, distinct_keys, keys, "left_anti").select(*df.columns)
    candidates = df.join(*bloom_filter, "left_semi")
    return df.join(*bloom_filter, "left_anti").unionByName(
        lookup_join(candidates, distinct_keys, keys, "left_anti")
    )


def prefilter_by_keys(df: DataFrame, other_df: DataFrame, on: Keys) -> DataFrame:
    """Prefilter `df` by the keys of `other_df` to reduce a join's shuffle. Unmatched rows may remain."""
    bloom_filter = _build_bloom_filter(df, other_df, normalize_keys(on))
    return df if bloom_filter is None else df.join(*bloom_filter, "left_semi")


def _build_bloom_filter(
    df: DataFrame, other_df: DataFrame, keys: list[str]
) -> tuple[DataFrame, Column] | None:
    """Return a Bloom filter table of the keys in `other_df`, and the condition for joining to it.

    The table is sized to the small-input threshold. Returns None if a filter cannot be used or would
    not help, i.e. the keys can be broadcast directly or are at least as large as `df`.
    """
    num_slots = get_setting(df.sparkSession, SMALL_INPUT_BYTES) // _BLOOM_ROW_BYTES
    keys_df = other_df.select(*keys)
    types_match = df.select(*keys).dtypes == keys_df.dtypes
    if (
        num_slots < 1
        or not types_match
        or input_bytes(df) <= input_bytes(keys_df)
        or fits_broadcast(df, keys_df)
    ):
        return None
    hash_expr = f"xxhash64({', '.join(keys)})"
    slot = f"shiftrightunsigned({hash_expr}, {6 * _BLOOM_BITS_PER_KEY}) % {num_slots}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))"
        for i in range(_BLOOM_BITS_PER_KEY)
    )
    bloom_df = keys_df.groupBy(F.expr(f"{slot} AS _slot")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return F.broadcast(stage(bloom_df, "key-sieve")), F.expr(
        f"{slot} = _slot AND (({bitmask}) & ~_bits) = 0"
    )


def fits_broadcast(df: DataFrame, lookup_df: DataFrame) -> bool:
    """Return whether `lookup_df` is verified to be small enough for a broadcast join with `df`."""
    lookup_bytes = input_bytes(lookup_df)
    threshold = get_setting(lookup_df.sparkSession, SMALL_INPUT_BYTES)
    if lookup_bytes <= threshold:
        return True
    limit = min(
        _BROADCAST_LIMIT_MULTIPLIER * threshold,
        input_bytes(df) // _BROADCAST_SIZE_RATIO,
    )
    # Files are compressed, so also check the uncompressed size of a table near the limit.
    return lookup_bytes <= limit and _uncompressed_bytes(lookup_df) <= limit


def _uncompressed_bytes(df: DataFrame) -> int:
    non_numeric_columns = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    payload_bytes = (
        F.octet_length(F.to_json(F.struct(*non_numeric_columns)))
        if non_numeric_columns
        else F.lit(0)
    )
    return df.agg(F.sum(8 * len(df.columns) + payload_bytes)).first()[0] or 0


def _row_hash(df: DataFrame) -> Column:
    """Return a hash that can differ between duplicate rows and, unlike a random number, is stable across retries."""
    with suppress(AnalysisException):
        metadata = df.metadataColumn("_metadata")
        if "row_index" in df.select(metadata).schema[0].dataType.fieldNames():
            # Hashing the Parquet row index preserves predicate pushdown and column pruning.
            return F.hash(metadata["row_index"])
    return F.hash(F.spark_partition_id(), *df.columns)
