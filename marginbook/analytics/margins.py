"""Margin analytics by order, period and seller."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.money import total
from marginbook.functions.ratios import percent
from marginbook.functions.times import cast_to_date, month_start
from marginbook.operators.combine import compute_subtotals
from marginbook.operators.dedup import explode_periods, select_winners_by_period
from marginbook.operators.lines import (
    prune_items_by_min_id,
    join_sellers,
    get_winner_lines,
)
from marginbook.operators.summary import (
    SUMMARY_KEYS,
    merge_summaries,
    get_reported_orders,
    build_seller_summary,
    summary_aggregates,
    join_item_totals,
)
from marginbook.schemas import CANCELLED
from marginbook.window import ReportWindow, cutoff_date


def order_totals(
    records: DataFrame, items: DataFrame, sellers: DataFrame, window: ReportWindow
) -> DataFrame:
    """Return the line, SKU and unit counts, revenue, cost and margin of each reported order."""
    orders = get_reported_orders(
        records,
        items,
        window,
        F.expr("count(DISTINCT sku) AS distinct_skus"),
        F.expr("sum(qty) AS units"),
    )
    order_columns = ["order_id", "external_id", "date", "channel", "seller", "status"]
    metric_columns = [
        "items_count",
        "distinct_skus",
        "units",
        "revenue",
        "cost",
        "margin",
    ]
    margin_pct = percent("margin", "revenue").alias("margin_pct")
    return join_sellers(orders, sellers).select(
        *order_columns, *metric_columns, margin_pct
    )


def multi_window_summary(
    records: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    as_of: date,
    window_days: Sequence[int],
) -> DataFrame:
    """Build the channel and seller summary for several trailing windows in one pass over the tables."""
    periods = [(cutoff_date(as_of, days), None) for days in window_days]
    items = prune_items_by_min_id(items, records, ReportWindow(as_of, max(window_days)))
    orders = join_sellers(
        join_item_totals(select_winners_by_period(records, periods), items), sellers
    )
    partial_summary = build_seller_summary(orders, by=["won_periods", *SUMMARY_KEYS])
    per_window = explode_periods(partial_summary, window_days, "window_days")
    return merge_summaries(per_window, by=["window_days", *SUMMARY_KEYS])


def margin_subtotals(summary: DataFrame) -> DataFrame:
    """Add channel subtotals, seller subtotals and a grand total to a channel and seller summary."""
    grains = {
        "channel_seller": SUMMARY_KEYS,
        "channel": ["channel"],
        "seller": ["seller"],
        "total": [],
    }
    return compute_subtotals(summary, grains, *summary_aggregates())


def daily_channel_margin(orders: DataFrame) -> DataFrame:
    """Compute daily margin by channel, with a rolling seven-calendar-day total and a running total."""
    daily = orders.groupBy("channel", cast_to_date("date").alias("order_day")).agg(
        F.expr("count(*) AS unique_orders"), total("margin")
    )
    channel_window = Window.partitionBy("channel").orderBy(F.unix_date("order_day"))
    return daily.withColumns(
        {
            "margin_7d": F.sum("margin").over(
                channel_window.rangeBetween(-6, Window.currentRow)
            ),
            "running_margin": F.sum("margin").over(channel_window),
        }
    )


def monthly_seller_growth(orders: DataFrame) -> DataFrame:
    """Compute each seller's monthly margin, month-over-month growth and rank within the month."""
    seller_window = "(PARTITION BY seller ORDER BY order_month)"
    return (
        orders.groupBy("seller", month_start("date").alias("order_month"))
        .agg(total("margin"))
        .selectExpr(
            "*",
            f"""CASE WHEN lag(order_month) OVER {seller_window} = add_months(order_month, -1)
                     THEN lag(margin) OVER {seller_window} END AS prev_margin""",
        )
        .select(
            "*",
            percent(F.expr("margin - prev_margin"), F.abs("prev_margin")).alias(
                "growth_pct"
            ),
            F.expr(
                "bigint(rank() OVER (PARTITION BY order_month ORDER BY margin DESC)) AS month_rank"
            ),
        )
    )


def margin_bridge(lines: DataFrame, month: date) -> DataFrame:
    """Decompose each channel's month-over-month margin change for the month containing `month`.

    Products sold in both months contribute a `volume_effect`, valued at the prior unit margin,
    and a `price_effect` and `cost_effect` on the current units. The remainder is the `range_effect`
    of products sold in only one month, so the four effects sum to the total change.
    """
    months_back = F.months_between(F.lit(month.replace(day=1)), month_start("date"))
    products = (
        lines.withColumn("months_back", months_back)
        .filter("months_back IN (0, 1)")
        .groupBy("channel", "sku")
        .agg(
            *[
                F.expr(
                    f"sum(if(months_back = {offset}, {metric}, 0)) AS {prefix}_{metric}"
                )
                for prefix, offset in (("old", 1), ("new", 0))
                for metric in ("qty", "revenue", "cost")
            ]
        )
        .withColumn(
            "growth",
            F.expr("CASE WHEN old_qty > 0 AND new_qty > 0 THEN new_qty / old_qty END"),
        )
    )
    effects = {
        "volume_effect": "(growth - 1) * (old_revenue - old_cost)",
        "price_effect": "new_revenue - growth * old_revenue",
        "cost_effect": "growth * old_cost - new_cost",
    }
    return products.groupBy("channel").agg(
        total("old_revenue - old_cost", "prev_margin"),
        total("new_revenue - new_cost", "margin"),
        *[
            F.expr(f"coalesce(sum({effect}), 0) AS {name}")
            for name, effect in effects.items()
        ],
        total(
            "if(growth IS NULL, new_revenue - new_cost - (old_revenue - old_cost), 0)",
            "range_effect",
        ),
    )


def cancellation_losses(orders: DataFrame) -> DataFrame:
    """Compute cancellation counts, rates and lost margin for reported orders by channel and seller."""
    is_cancelled = f"status = '{CANCELLED}'"
    return (
        orders.groupBy(*SUMMARY_KEYS)
        .agg(
            F.expr("count(*) AS unique_orders"),
            F.expr(f"count_if({is_cancelled}) AS cancelled_orders"),
            total("margin"),
            total(f"if({is_cancelled}, margin, NULL)", "cancelled_margin"),
        )
        .select(
            *SUMMARY_KEYS,
            "unique_orders",
            "cancelled_orders",
            percent("cancelled_orders", "unique_orders").alias("cancel_pct"),
            "margin",
            "cancelled_margin",
            F.expr("margin - cancelled_margin AS net_margin"),
        )
    )


def approx_margin_quantiles(
    records: DataFrame,
    items: DataFrame,
    window: ReportWindow,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate line margin percentiles by channel, with a relative rank error of at most 1/`accuracy`."""
    fractions = [pct / 100 for pct in percentiles]
    return (
        get_winner_lines(records, items, window)
        .groupBy("channel")
        .agg(
            F.expr("count(*) AS items_count"),
            F.percentile_approx("margin", fractions, accuracy).alias("margins"),
        )
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("position", "pct"))
        .selectExpr("channel", "pct", "items_count", "margins[position] AS margin")
    )
