"""Exact percentiles per group, without holding any group's values in memory."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.operators.ordered import (
    over_preceding,
    over_group,
    add_running_aggregates,
)
from marginbook.operators.skew import Keys, normalize_keys
from marginbook.runtime.scratch import stage_if_large


def exact_percentiles(
    df: DataFrame,
    keys: Keys,
    value_column: str,
    percentiles: Mapping[str, int],
    *aggregates: Column,
) -> DataFrame:
    """Return one row per group, with its non-null count in `observations` and a column per percentile.

    Uses the nearest-rank method: the p-th percentile is the smallest observed value with at least
    p% of the group at or below it. Values are pre-aggregated into a histogram before the shuffle,
    so additional `aggregates` see one row per distinct value, with its frequency in `copies`.
    """
    keys = normalize_keys(keys)
    histogram = (
        df.filter(f"{value_column} IS NOT NULL")
        .groupBy(*keys, value_column)
        .agg(F.expr("count(*) AS copies"))
    )
    ranked = add_running_aggregates(
        stage_if_large(histogram, "histogram"),
        keys,
        [value_column],
        _below=over_preceding("sum", "copies"),
        _size=over_group("sum", "copies"),
    )
    scaled_rank = "(coalesce(_below, 0) + copies) * 100"
    percentile_exprs = [
        F.expr(
            f"min({value_column}) FILTER (WHERE {scaled_rank} >= _size * {pct}) AS {name}"
        )
        for name, pct in percentiles.items()
    ]
    return ranked.groupBy(*keys).agg(
        F.expr("sum(copies) AS observations"), *aggregates, *percentile_exprs
    )
