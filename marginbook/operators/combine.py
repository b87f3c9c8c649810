"""Combine multiple results into a single DataFrame."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a `label_col` column with each row's source name."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def add_placeholder_rows(
    df: DataFrame, label_col: str, values: Sequence[str]
) -> DataFrame:
    """Append a null-filled row for each of `values`, so grouping by `label_col` includes them all."""
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values)))
    )
    return df.unionByName(placeholders.toDF(label_col), allowMissingColumns=True)


def compute_subtotals(
    df: DataFrame, grains: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate at several named grains at once. Keys that a grain does not use are null.

    Unlike `cube`, this returns a row for a grain with no keys even if `df` is empty.
    """
    keys = dict.fromkeys(key for grain in grains.values() for key in grain)
    grain = F.col("grain")
    grouping_keys = [
        F.when(
            grain.isin([name for name in grains if key in grains[name]]), F.col(key)
        ).alias(key)
        for key in keys
    ]
    exploded = df.withColumn("grain", F.explode(F.lit(list(grains))))
    grand_total_grains = [name for name in grains if not grains[name]]
    return (
        add_placeholder_rows(exploded, "grain", grand_total_grains)
        .groupBy(grain, *grouping_keys)
        .agg(*aggregates)
    )
