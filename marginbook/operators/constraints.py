"""Queries that find table constraint violations, since file storage does not enforce constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.operators.skew import Keys, normalize_keys, lookup_join


def find_primary_key_violations(
    df: DataFrame, keys: Keys, *aggregates: Column
) -> DataFrame:
    """Return each duplicate key with its `record_count`. Keys containing nulls are ignored."""
    keys = normalize_keys(keys)
    grouped = df.dropna(subset=keys).groupBy(*keys)
    return grouped.agg(F.expr("count(*) AS record_count"), *aggregates).filter(
        "record_count > 1"
    )


def count_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count (`checked`) and null count (`missing`) for each required column."""
    count_structs = ", ".join(
        f"struct('{name}' AS column_name, count(*) AS checked, count(*) - count({name}) AS missing)"
        for name in columns
    )
    return df.selectExpr(f"array({count_structs}) AS counts").selectExpr(
        "inline(counts)"
    )


def find_orphan_rows(
    child: DataFrame, parent: DataFrame, on: str, parent_key: str = "id"
) -> DataFrame:
    """Return child rows whose foreign key has no matching parent. Null foreign keys are allowed."""
    parent_keys = parent.selectExpr(f"{parent_key} AS {on}")
    non_null_children = child.filter(f"{on} IS NOT NULL")
    return lookup_join(non_null_children, parent_keys, on, "left_anti").select(
        *child.columns
    )
