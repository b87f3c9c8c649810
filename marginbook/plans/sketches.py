"""Estimate distinct order counts over any period from stored daily HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.times import cast_to_date, month_start
from marginbook.operators.combine import compute_subtotals
from marginbook.sources.store import Snapshot, TableStore

DAILY_SKETCHES_TABLE = "daily_order_sketches"

# 2**14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def write_daily_sketches(store: TableStore, records: DataFrame) -> None:
    """Write the record count and an HLL sketch of the order keys for each day and channel."""
    # hll_sketch_agg ignores empty strings, which are valid keys, so hash the keys first.
    sketches = records.groupBy(cast_to_date("date").alias("order_day"), "channel").agg(
        F.expr("count(*) AS record_count"),
        F.hll_sketch_agg(F.xxhash64("external_id"), _HLL_LG_CONFIG_K).alias(
            "order_keys"
        ),
    )
    store.publish(DAILY_SKETCHES_TABLE, sketches)


def estimate_orders(snapshot: Snapshot) -> DataFrame:
    """Return exact record counts and approximate distinct order counts.

    Results are aggregated by channel and month, by channel, and overall.
    """
    return compute_subtotals(
        snapshot.read(DAILY_SKETCHES_TABLE).withColumn(
            "order_month", month_start("order_day")
        ),
        {
            "channel_month": ["channel", "order_month"],
            "channel": ["channel"],
            "total": [],
        },
        F.expr("coalesce(sum(record_count), 0) AS record_count"),
        F.expr(
            "coalesce(hll_sketch_estimate(hll_union_agg(order_keys)), 0) AS approx_orders"
        ),
    )
