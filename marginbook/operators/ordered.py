"""Skew-resistant sorting, row numbering and running aggregates.

A window function processes each group in a single task. This module splits large groups into
contiguous slices instead. Each slice is aggregated independently, then combined with the
aggregate of the preceding slices, joined from an offsets table with one row per slice.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.columns import ColumnOrName
from marginbook.operators.skew import Keys, normalize_keys, estimate_salt_buckets
from marginbook.runtime.scratch import is_small, stage_if_large, stage
from marginbook.runtime.session import get_shuffle_partitions

SortOrder = Sequence[ColumnOrName]

# SQL templates that merge the partial results of two adjacent slices, per supported aggregate.
_COMBINE_TEMPLATES = {
    "sum": "{} + {}",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}

# monotonically_increasing_id uses this many low bits for the row number, and the rest for the partition ID.
_ROW_BITS = 33


class WindowAggregate(NamedTuple):
    """An aggregate (`sum`, `min` or `max`) of a SQL expression over rows of the same group."""

    aggregate: str
    value: str
    whole_group: bool


def over_preceding(aggregate: str, value: str) -> WindowAggregate:
    """Define an aggregate over all preceding rows; null for the first row of a group."""
    return WindowAggregate(aggregate, value, whole_group=False)


def over_group(aggregate: str, value: str) -> WindowAggregate:
    """Define an aggregate over all rows of the group."""
    return WindowAggregate(aggregate, value, whole_group=True)


def add_running_aggregates(
    df: DataFrame, keys: Keys, order: SortOrder, **folds: WindowAggregate
) -> DataFrame:
    """Add a column for each aggregate in `folds`, partitioned by `keys` and sorted by `order`.

    `order` must be unique within each group. Without `keys`, all rows form one group. A large
    `df` is scanned more than once, so pass a materialized table rather than an expensive plan.
    """
    keys = normalize_keys(keys)
    if not keys:
        aggregate_fn = _aggregate_over_window if is_small(df) else _aggregate_by_range
        return aggregate_fn(df, keys, order, folds)
    salt_buckets = estimate_salt_buckets(df, keys)
    if salt_buckets is None:
        return _aggregate_over_window(df, keys, order, folds)
    non_skewed = _aggregate_over_window(
        df.filter(salt_buckets == 1), keys, order, folds
    )
    return non_skewed.unionByName(
        _aggregate_by_range(df.filter(salt_buckets > 1), keys, order, folds)
    )


def add_running_aggregates_by_range(
    df: DataFrame, order: SortOrder, **folds: WindowAggregate
) -> DataFrame:
    """Add global running aggregates using range partitioning, regardless of the actual or estimated size of `df`."""
    return _aggregate_by_range(df, [], order, folds)


def add_running_aggregates_by_id(
    df: DataFrame, id_column: str, slice_bits: int = 18, **folds: WindowAggregate
) -> DataFrame:
    """Add global running aggregates ordered by a unique integer ID, without a global sort.

    The ID's upper bits determine its slice, so each slice holds at most 2**`slice_bits` rows.
    """
    sliced = df.withColumn("_slice", F.shiftright(id_column, slice_bits))
    totals = _aggregate_slices(sliced, [], folds).withColumnRenamed(
        "_slice", "_upper_bits"
    )
    offsets = add_running_aggregates(
        stage_if_large(totals, "slice-totals"),
        [],
        ["_upper_bits"],
        **_build_offset_aggregates(folds),
    )
    return _apply_slice_offsets(
        sliced,
        offsets.withColumnRenamed("_upper_bits", "_slice"),
        [],
        [id_column],
        folds,
    )


def sort_rows(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort by `order`, breaking ties by source partition so that equal keys can be split across tasks."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order, "_origin")
        .drop("_origin")
    )


def number_rows(df: DataFrame, order: SortOrder, output_column: str) -> DataFrame:
    """Prepend a consecutive, 1-based row number in `order`, using a single sort."""
    sorted_df = stage(
        sort_rows(df, order)
        .withColumn("_place", F.monotonically_increasing_id())
        .withColumn("_slice", F.shiftright("_place", _ROW_BITS)),
        "sorted-rows",
    )
    offsets = _aggregate_over_window(
        sorted_df.groupBy("_slice").count(),
        [],
        ["_slice"],
        {"_offset": over_preceding("sum", "count")},
    )
    row_number_expr = f"coalesce(_offset, 0) + _place - shiftleft(_slice, {_ROW_BITS}) + 1 AS {output_column}"
    # Safe to broadcast: there is only one offset per sorted partition.
    with_offsets = sorted_df.join(F.broadcast(offsets.drop("count")), "_slice")
    return with_offsets.select(F.expr(row_number_expr), *df.columns)


def _aggregate_over_window(
    df: DataFrame,
    keys: list[str],
    order: SortOrder,
    folds: Mapping[str, WindowAggregate],
) -> DataFrame:
    window_spec = Window.partitionBy(*keys).orderBy(*order)
    columns = {}
    for name, agg in folds.items():
        frame_end = Window.unboundedFollowing if agg.whole_group else -1
        frame = window_spec.rowsBetween(Window.unboundedPreceding, frame_end)
        columns[name] = F.expr(f"{agg.aggregate}({agg.value})").over(frame)
    return df.withColumns(columns)


def _aggregate_by_range(
    df: DataFrame,
    keys: list[str],
    order: SortOrder,
    folds: Mapping[str, WindowAggregate],
) -> DataFrame:
    # Spark resamples the range boundaries on every action; staging keeps them stable.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned = df.repartitionByRange(num_partitions, *keys, *order)
    sliced = stage(partitioned.withColumn("_slice", F.spark_partition_id()), "slices")
    offsets = _aggregate_over_window(
        _aggregate_slices(sliced, keys, folds),
        keys,
        ["_slice"],
        _build_offset_aggregates(folds),
    )
    # Safe to broadcast: at most one row per range partition, plus one per hot key.
    return _apply_slice_offsets(
        sliced.repartitionById(num_partitions, "_slice"),
        F.broadcast(offsets),
        keys,
        order,
        folds,
    )


def _aggregate_slices(
    sliced: DataFrame, keys: list[str], folds: Mapping[str, WindowAggregate]
) -> DataFrame:
    agg_exprs = [
        F.expr(f"{agg.aggregate}({agg.value}) AS {name}") for name, agg in folds.items()
    ]
    return sliced.groupBy(*keys, "_slice").agg(*agg_exprs)


def _build_offset_aggregates(
    folds: Mapping[str, WindowAggregate],
) -> dict[str, WindowAggregate]:
    return {name: agg._replace(value=name) for name, agg in folds.items()}


def _apply_slice_offsets(
    sliced: DataFrame,
    offsets: DataFrame,
    keys: list[str],
    order: SortOrder,
    folds: Mapping[str, WindowAggregate],
) -> DataFrame:
    local_df = _aggregate_over_window(sliced, [*keys, "_slice"], order, folds)
    join_conditions = [
        "local._slice = carried._slice",
        *[f"local.{key} <=> carried.{key}" for key in keys],
    ]
    columns = {name: f"local.{name}" for name in local_df.columns if name != "_slice"}
    for name, agg in folds.items():
        local_col = f"local.{name}"
        offset_col = f"carried.{name}"
        combined = f"coalesce({_COMBINE_TEMPLATES[agg.aggregate].format(offset_col, local_col)}, {offset_col}, {local_col})"
        columns[name] = offset_col if agg.whole_group else combined
    joined = local_df.alias("local").join(
        offsets.alias("carried"), F.expr(" AND ".join(join_conditions))
    )
    return joined.selectExpr(*[f"{expr} AS {name}" for name, expr in columns.items()])
