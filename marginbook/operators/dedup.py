"""Deduplicate order records, keeping the highest-priority record (the winner) for each order.

Records are ranked by latest delivery (nulls last), then latest update. The lowest id breaks any
remaining tie, so results are deterministic across reruns and task retries. Status is ignored.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.times import start_of_day
from marginbook.operators.ordered import (
    SortOrder,
    over_preceding,
    add_running_aggregates,
)
from marginbook.operators.skew import Keys, normalize_keys, lookup_join
from marginbook.schemas import ORDERS
from marginbook.window import ReportWindow

# `record_priority` as a comparable SQL struct for aggregates. Greater values have higher priority.
PRIORITY_EXPR = "struct(delivered_at, updated_at, ~id AS reversed_id)"
# SQL aggregate that returns a group's highest-priority record as a struct.
BEST_RECORD_EXPR = f"max_by(struct({', '.join(ORDERS.columns)}), {PRIORITY_EXPR})"

# Each period uses one bit of a signed 64-bit bitmask.
MAX_PERIODS = 63


def record_priority() -> list[Column]:
    """Return the sort order that ranks an order's highest-priority record first."""
    return [
        F.desc_nulls_last("delivered_at"),
        F.desc_nulls_last("updated_at"),
        F.asc("id"),
    ]


def filter_to_window(
    df: DataFrame, window: ReportWindow | None, time_col: str = "date"
) -> DataFrame:
    """Return the rows within `window`, or all rows if `window` is None."""
    return (
        df
        if window is None
        else df.filter(F.col(time_col) >= start_of_day(window.cutoff))
    )


def get_top_n_per_group(
    df: DataFrame, keys: Keys, priority: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based row number in `rank_col`.

    Spark also applies the limit before the shuffle, which reduces skew from hot keys.
    """
    keys = normalize_keys(keys)
    # Keys often share a long prefix; leading with their hash lets the sort compare integers.
    window_spec = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*priority)
    return df.withColumn(rank_col, F.row_number().over(window_spec)).filter(
        f"{rank_col} <= {n}"
    )


def deduplicate_by_priority(
    df: DataFrame, keys: Keys, priority: SortOrder
) -> DataFrame:
    """Keep the first row for each key in `priority` order."""
    return get_top_n_per_group(df, keys, priority, 1, "_place").drop("_place")


def select_winners(records: DataFrame, window: ReportWindow | None = None) -> DataFrame:
    """Return each order's highest-priority record, considering only records within `window`."""
    return deduplicate_by_priority(
        filter_to_window(records, window), "external_id", record_priority()
    )


def add_priority_rank(df: DataFrame, keys: Keys, priority: SortOrder) -> DataFrame:
    """Add `rn`, the 1-based row number within each group in `priority` order."""
    ranked = add_running_aggregates(df, keys, priority, rn=over_preceding("sum", "1"))
    return ranked.withColumn("rn", F.expr("coalesce(rn, 0) + 1"))


def find_duplicate_key_rows(df: DataFrame, keys: Keys) -> DataFrame:
    """Return all rows with a duplicate key, adding the key's row count as `key_records`."""
    keys = normalize_keys(keys)
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(F.expr("count(*) AS key_records"))
        .filter("key_records > 1")
    )
    return lookup_join(df, duplicate_keys, keys).select(*df.columns, "key_records")


def select_winners_by_period(
    records: DataFrame, periods: Sequence[tuple[date, date | None]]
) -> DataFrame:
    """Select winners for multiple overlapping periods without replicating records per period.

    Each period is an inclusive (start, end) date range, with end None if open-ended. A record that
    wins any period is returned once, with bit i of `won_periods` set if it wins period i.
    """
    if not 0 < len(periods) <= MAX_PERIODS:
        raise ValueError(f"expected 1 to {MAX_PERIODS} periods, got {len(periods)}")
    bit_exprs = [
        f"if(_day BETWEEN DATE '{start}' AND DATE '{end or date.max}', {1 << position}L, 0L)"
        for position, (start, end) in enumerate(periods)
    ]
    with_period_mask = (
        records.filter(
            F.col("date") >= start_of_day(min(start for start, _ in periods))
        )
        .withColumn("_day", F.expr("CAST(date AS date)"))
        .withColumn("_entered", F.expr(" | ".join(bit_exprs)))
    )
    # Only the top record per key and period mask can win. Deduplicating leaves each key at most
    # two candidates per period, so the window partitions below stay small even for hot keys.
    candidates = deduplicate_by_priority(
        with_period_mask, ["external_id", "_entered"], record_priority()
    )
    higher_priority_window = (
        Window.partitionBy(F.xxhash64("external_id"), "external_id")
        .orderBy(*record_priority())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidates.withColumn(
            "_lost", F.bit_or("_entered").over(higher_priority_window)
        )
        .select(
            *records.columns, F.expr("_entered & ~coalesce(_lost, 0) AS won_periods")
        )
        .filter("won_periods != 0")
    )


def explode_periods(
    df: DataFrame, labels: Sequence[object], label_col: str
) -> DataFrame:
    """Emit one row per set bit in `won_periods`, with that period's label in `label_col`."""
    return (
        df.select("*", F.posexplode(F.lit(list(labels))).alias("_period", label_col))
        .filter("getbit(won_periods, _period) = 1")
        .drop("_period", "won_periods")
    )
