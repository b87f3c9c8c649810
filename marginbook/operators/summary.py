"""Totals per order, and the margin summaries built from them.

Lines are aggregated per order before they are joined to order records. This reduces the largest
shuffle, collapses an order of any size into one row, and replaces a distinct count with a plain count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marginbook.functions.money import round_money, total
from marginbook.operators.changes import to_signed_deltas
from marginbook.operators.dedup import select_winners
from marginbook.operators.lines import prune_items_by_min_id, join_sellers, line_margin
from marginbook.operators.ordered import SortOrder
from marginbook.operators.skew import lookup_join, prefilter_by_keys
from marginbook.schemas import MONEY_TOTAL
from marginbook.window import ReportWindow

SUMMARY_KEYS = ("channel", "seller")
# The only columns a summary needs from a winning (deduplicated) order record.
WINNER_COLUMNS = ("id", "channel", "seller_id")
SUMMARY_SCHEMA = StructType(
    [
        *[StructField(name, StringType()) for name in SUMMARY_KEYS],
        *[StructField(name, MONEY_TOTAL) for name in ("revenue", "cost", "margin")],
        *[StructField(name, LongType()) for name in ("items_count", "unique_orders")],
    ]
)


def aggregate_item_totals(
    items: DataFrame, *aggregates: Column, by: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Compute `items_count`, `revenue`, `cost`, `margin` and any additional `aggregates` per order."""
    totals = items.groupBy(*by).agg(
        F.expr("count(*) AS items_count"), total("revenue"), total("cost"), *aggregates
    )
    return line_margin(totals)


def aggregate_record_totals(items: DataFrame) -> DataFrame:
    """Compute the item totals used for incremental summary updates, keyed by record `id`."""
    return aggregate_item_totals(items).selectExpr(
        "order_id AS id", "items_count", "revenue", "cost"
    )


def join_item_totals(
    records: DataFrame, items: DataFrame, *aggregates: Column, how: str = "inner"
) -> DataFrame:
    """Join each record to its item totals, renaming `id` to `order_id`."""
    orders = records.withColumnRenamed("id", "order_id")
    return orders.join(aggregate_item_totals(items, *aggregates), "order_id", how)


def get_reported_orders(
    records: DataFrame,
    items: DataFrame,
    window: ReportWindow | None,
    *aggregates: Column
) -> DataFrame:
    """Return one row per deduplicated order that has lines, with its item totals."""
    return join_item_totals(
        select_winners(records, window),
        prune_items_by_min_id(items, records, window),
        *aggregates
    )


def aggregate_lines_by_order(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate already joined export lines into one row of totals per order."""
    order_columns = ("order_id", "external_id", "channel", "seller", "status")
    return aggregate_item_totals(lines, *aggregates, by=order_columns)


def build_seller_summary(
    orders: DataFrame, by: Sequence[str] = SUMMARY_KEYS
) -> DataFrame:
    """Compute revenue, cost, margin, line count and order count per group. Expects one row per order."""
    return merge_summaries(orders.withColumn("unique_orders", F.lit(1)), by)


def merge_summaries(
    summaries: DataFrame, by: Sequence[str] = SUMMARY_KEYS
) -> DataFrame:
    """Sum summary rows per group. The result is exact because each order belongs to only one row."""
    return summaries.groupBy(*by).agg(*summary_aggregates())


def summary_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up summary metrics."""
    return [
        total("revenue"),
        total("cost"),
        round_money(F.expr("coalesce(sum(revenue) - sum(cost), 0)")).alias("margin"),
        F.expr("coalesce(sum(items_count), 0) AS items_count"),
        F.expr("coalesce(sum(unique_orders), 0) AS unique_orders"),
    ]


def apply_summary_deltas(
    summary: DataFrame,
    affected_orders: DataFrame,
    old_totals: DataFrame,
    added_totals: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Update a summary for orders with a new winning record or added lines, dropping empty groups.

    `affected_orders` holds the `old` and `new` winning record of each such order. The old record's
    `old_totals` are subtracted, and the new record's `old_totals` and `added_totals` are added.
    """
    deltas = to_signed_deltas(affected_orders)
    totals = old_totals.withColumn("is_added", F.lit(False)).union(
        added_totals.withColumn("is_added", F.lit(True))
    )
    metric_deltas = (
        lookup_join(prefilter_by_keys(totals, deltas, "id"), deltas, "id")
        .filter("sign > 0 OR NOT is_added")
        .groupBy("id", "sign", "channel", "seller_id")
        .agg(
            total("sign * revenue", "revenue"),
            total("sign * cost", "cost"),
            F.expr("sum(sign * items_count) AS items_count"),
        )
        .withColumnRenamed("sign", "unique_orders")
    )
    merged = merge_summaries(
        summary.unionByName(
            join_sellers(metric_deltas, sellers), allowMissingColumns=True
        )
    )
    return merged.filter("items_count > 0")


def sort_summary(summary: DataFrame) -> DataFrame:
    """Sort by descending margin and add a 1-based row number in `summary_pos`.

    A single task is enough: a summary has one row per channel and seller, regardless of order volume.
    """
    sort_order: SortOrder = [F.desc("margin"), *SUMMARY_KEYS]
    position = F.row_number().over(Window.orderBy(*sort_order)).cast("long")
    return summary.withColumn("summary_pos", position).orderBy(*sort_order)


def channel_margin(df: DataFrame) -> DataFrame:
    """Compute total margin per channel, sorted by channel. Accepts lines, orders or summary rows."""
    return df.groupBy("channel").agg(total("margin")).orderBy("channel")
