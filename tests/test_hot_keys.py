"""Test that operators match standard Spark results and balance partitions under key skew."""

import math
import random
from collections import Counter
from functools import partial
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marginbook.operators.lines import order_lines
from marginbook.operators.ordered import (
    over_preceding,
    number_rows,
    over_group,
    add_running_aggregates,
    add_running_aggregates_by_id,
    sort_rows,
)
from marginbook.operators.quantiles import exact_percentiles
from marginbook.operators.skew import estimate_salt_buckets, lookup_join
from marginbook.plans.sql_script import ORDER_LINES_SCRIPT, run_script
from marginbook.runtime.scratch import input_bytes, stage
from marginbook.runtime.session import HOT_KEY_ROWS, SMALL_INPUT_BYTES, configured
from marginbook.schemas import ORDER_ITEMS
from tests.builders import make_df_from_columns, make_df, item, rows, sorted_rows
from tests.worked_example import WINDOW

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    rng = random.Random(0)
    keys = ["hot"] * 800 + [None] * 100 + [f"cold {n // 4}" for n in range(100)]
    rng.shuffle(keys)
    values = [rng.choice([None, *range(-20, 20)]) for _ in keys]
    return make_df_from_columns(
        spark, key=keys, id=rng.sample(range(-5000, 5000), len(keys)), value=values
    )


def largest_task_share(df):
    partition_sizes = Counter(
        partition_id
        for partition_id, *_ in rows(df.select(F.spark_partition_id(), "*"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_only_hot_keys_are_salted(skewed):
    assert set(
        rows(skewed.filter(estimate_salt_buckets(skewed, "key") > 1), "key")
    ) == {("hot",), (None,)}
    assert estimate_salt_buckets(skewed, "id") is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("unused_keys", [1, 1000])
def test_lookup_join_matches_standard_join(spark, skewed, how, unused_keys):
    keys = ["hot", "hot", "cold 1", None, *[f"unused {n}" for n in range(unused_keys)]]
    lookup_df = make_df_from_columns(spark, key=keys, label=range(len(keys)))
    joined_df = lookup_join(skewed, lookup_df, "key", how)
    assert sorted_rows(joined_df) == sorted_rows(skewed.join(lookup_df, "key", how))


def test_lookup_join_does_not_broadcast_highly_compressed_table(spark, capsys):
    lookup_df = stage(
        spark.range(0, 100, 1, 1).withColumn("text", F.lit("x" * 1000)), "compressible"
    )
    with configured(
        spark, {SMALL_INPUT_BYTES: input_bytes(lookup_df) // 2, HOT_KEY_ROWS: 10**6}
    ):
        lookup_join(spark.range(10**7), lookup_df, "id").explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize(
    ("table_rows", "is_broadcast"), [(100, True), (1000, True), (2000, False)]
)
def test_lookup_join_respects_broadcast_size_limit(
    spark, capsys, table_rows, is_broadcast
):
    with configured(spark, {SMALL_INPUT_BYTES: 1000, HOT_KEY_ROWS: 10**6}):
        lookup_join(spark.range(10**7), spark.range(table_rows), "id").explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_lookup_join_rejects_mismatched_key_types(skewed):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(skewed, skewed.selectExpr("int(id) AS id"), "id")


def test_lookup_join_distributes_identical_rows_across_partitions(spark):
    duplicates_df = spark.range(6400, numPartitions=64).selectExpr(
        "if(id < 0, '', 'hot') AS key"
    )
    joined_df = lookup_join(
        duplicates_df, make_df_from_columns(spark, key=["hot"], label=["a"]), "key"
    )
    assert largest_task_share(joined_df) < 0.5


@pytest.mark.parametrize(
    "export", [order_lines, partial(run_script, ORDER_LINES_SCRIPT)], ids=["api", "sql"]
)
def test_export_distributes_large_order_across_partitions(spark, example, export):
    items_df = make_df(spark, ORDER_ITEMS, [item(1, f"SKU-{n}") for n in range(1000)])
    lines_df = export(example.records, items_df, example.sellers, WINDOW)
    assert lines_df.count() == 1000
    assert largest_task_share(lines_df) < 0.5


def test_sort_distributes_identical_rows_across_partitions(spark):
    duplicates_df = spark.range(1600, numPartitions=16).selectExpr(
        "if(id < 0, '', 'hot') AS key"
    )
    assert largest_task_share(sort_rows(duplicates_df, ["key"])) < 0.5


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(skewed, keys):
    order_by = [F.desc("id")]
    aggregates = {name: over_preceding(name, "value") for name in ("sum", "min", "max")}
    result = add_running_aggregates(
        skewed, keys, order_by, **aggregates, whole=over_group("sum", "value")
    )

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_cols = [
        aggregate("value").over(preceding_window) for aggregate in (F.sum, F.min, F.max)
    ]
    assert sorted_rows(result) == sorted_rows(
        skewed.select("*", *expected_cols, F.sum("value").over(group_window))
    )
    assert largest_task_share(result) < 0.6


def test_running_aggregates_by_id_accumulate_across_slices(skewed):
    non_null_df = skewed.dropna(subset="value")
    result = add_running_aggregates_by_id(
        non_null_df, "id", slice_bits=7, so_far=over_preceding("sum", "value")
    )
    _, values, running_totals = zip(
        *sorted_rows(result, "id", "value", "so_far"), strict=True
    )
    assert list(running_totals) == [None, *accumulate(values[:-1])]


def test_rows_are_numbered_without_gaps(skewed):
    values_df = skewed.select("value").dropna()
    numbered_rows = sorted_rows(number_rows(values_df, [F.desc("value")], "position"))
    assert numbered_rows == list(
        enumerate(
            sorted((value for (value,) in rows(values_df)), reverse=True), start=1
        )
    )


def test_percentiles_are_exact(skewed):
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    values_by_key = {}
    for key, value in sorted_rows(skewed.dropna(subset="value"), "key", "value"):
        values_by_key.setdefault(key, []).append(value)
    assert sorted_rows(exact_percentiles(skewed, "key", "value", percentiles)) == [
        (
            key,
            len(values),
            *[
                values[math.ceil(len(values) * pct / 100) - 1]
                for pct in percentiles.values()
            ],
        )
        for key, values in values_by_key.items()
    ]
