"""Jobs that aggregate margin by order, period and seller."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marginbook.analytics import margins
from marginbook.operators.lines import get_winner_lines
from marginbook.operators.summary import get_reported_orders, build_seller_summary
from marginbook.plans.backfill import DAILY_MARGINS, backfill_margins
from marginbook.queries import sql_parts as sql
from marginbook.queries.defaults import (
    REPORT_DAY,
    WINDOW,
    get_orders_with_sellers,
    get_output_store,
)
from marginbook.sources.dataset import Dataset
from marginbook.window import ReportWindow


def order_totals(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Compute item counts, revenue, cost and margin for each reported order."""
    dataset = Dataset(spark, data_dir)
    return margins.order_totals(dataset.records, dataset.items, dataset.sellers, window)


ORDER_TOTALS_SQL = f"""
WITH {sql.LINES_WITH_SELLER_CTES}
SELECT order_id, external_id, date, channel, seller, status, count(*) AS items_count,
    count(DISTINCT sku) AS distinct_skus, sum(qty)::BIGINT AS units, sum(revenue) AS revenue,
    sum(cost) AS cost, sum(margin) AS margin,
    sum(margin) / nullif(sum(revenue), 0) * 100 AS margin_pct
FROM named_lines GROUP BY ALL
"""


def multi_window_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    window_days: Sequence[int] = (7, 30, 90, 150),
) -> DataFrame:
    """Build the channel and seller summary for several trailing windows."""
    dataset = Dataset(spark, data_dir)
    return margins.multi_window_summary(
        dataset.records, dataset.items, dataset.sellers, as_of, window_days
    )


MULTI_WINDOW_SUMMARY_SQL = f"""
WITH {sql.build_lines_ctes(f'''(
    SELECT DISTINCT ON (window_days, external_id) *
    FROM (VALUES (7), (30), (90), (150)) windows(window_days)
        JOIN order_records ON date >= DATE '2025-06-30' - window_days
    ORDER BY {sql.PRIORITY_ORDER})''')}
SELECT window_days, channel, seller, {sql.SUMMARY_AGGREGATES} FROM {sql.build_seller_join_subquery("lines")} GROUP BY ALL
"""


def daily_report_backfill(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill channel margins for each report date from the start of the month to `as_of`."""
    dataset = Dataset(spark, data_dir)
    store = get_output_store(spark, output_dir)
    start_date = window.as_of.replace(day=1)
    backfill_margins(
        store, dataset.records, dataset.items, start_date, window.as_of, window.days
    )
    return store.read(DAILY_MARGINS)


DAILY_REPORT_BACKFILL_SQL = f"""
WITH {sql.build_lines_ctes(f'''(
    SELECT DISTINCT ON (as_of, external_id) *
    FROM (SELECT DATE '2025-06-01' + range::INT AS as_of FROM range(30))
        JOIN order_records ON date >= as_of - 90 AND date < as_of + 1
    ORDER BY {sql.PRIORITY_ORDER})''')}
SELECT as_of, channel, count(DISTINCT order_id) AS unique_orders, sum(margin) AS margin
FROM lines GROUP BY ALL
"""


def daily_channel_margin(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Compute daily margin per channel, with rolling seven-day and running totals."""
    dataset = Dataset(spark, data_dir)
    return margins.daily_channel_margin(
        get_reported_orders(dataset.records, dataset.items, window)
    )


DAILY_CHANNEL_MARGIN_SQL = f"""
WITH {sql.LINES_CTES},
days AS (
    SELECT channel, date::DATE AS order_day, count(DISTINCT order_id) AS unique_orders,
        sum(margin) AS margin
    FROM lines GROUP BY ALL)
SELECT d.*, sum(e.margin) FILTER (e.order_day > d.order_day - 7) AS margin_7d,
    sum(e.margin) AS running_margin
FROM days d JOIN days e ON e.channel = d.channel AND e.order_day <= d.order_day GROUP BY ALL
"""


def monthly_seller_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's monthly margin, month-over-month growth and rank across the full history."""
    return margins.monthly_seller_growth(
        get_orders_with_sellers(Dataset(spark, data_dir), window=None)
    )


MONTHLY_SELLER_GROWTH_SQL = f"""
WITH {sql.build_lines_ctes(sql.build_winners_subquery(since=None))},
months AS (
    SELECT seller, date_trunc('month', date)::DATE AS order_month, sum(margin) AS margin
    FROM {sql.build_seller_join_subquery("lines")} GROUP BY ALL)
SELECT m.*, p.margin AS prev_margin,
    (m.margin - p.margin) / nullif(abs(p.margin), 0) * 100 AS growth_pct,
    rank() OVER (PARTITION BY m.order_month ORDER BY m.margin DESC) AS month_rank
FROM months m
    LEFT JOIN months p ON p.seller = m.seller AND p.order_month + INTERVAL 1 MONTH = m.order_month
"""


def margin_subtotals(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Build the summary with channel subtotals, seller subtotals and a grand total."""
    return margins.margin_subtotals(
        build_seller_summary(get_orders_with_sellers(Dataset(spark, data_dir), window))
    )


MARGIN_SUBTOTALS_SQL = f"""
WITH {sql.LINES_WITH_SELLER_CTES}
SELECT ['channel_seller', 'channel', 'seller', 'total'][grouping(channel, seller) + 1] AS grain,
    channel, seller, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(cost), 0) AS cost,
    coalesce(sum(margin), 0) AS margin, count(*) AS items_count,
    count(DISTINCT order_id) AS unique_orders
FROM named_lines GROUP BY CUBE (channel, seller)
"""


def margin_bridge(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Split each channel's monthly margin change into volume, price, cost and product range effects."""
    dataset = Dataset(spark, data_dir)
    return margins.margin_bridge(
        get_winner_lines(dataset.records, dataset.items, ReportWindow(as_of)), as_of
    )


MARGIN_BRIDGE_SQL = f"""
WITH {sql.LINES_CTES},
months AS (
    SELECT channel, sku, strftime(date, '%Y-%m') AS month, sum(qty) AS units, sum(margin) AS margin,
        CASE WHEN units > 0 THEN sum(revenue) / units END AS price,
        CASE WHEN units > 0 THEN sum(cost) / units END AS unit_cost
    FROM lines GROUP BY channel, sku, month)
SELECT channel, coalesce(sum(o.margin), 0) AS prev_margin, coalesce(sum(n.margin), 0) AS margin,
    coalesce(sum((n.units - o.units) * (o.price - o.unit_cost)) FILTER (n.units > 0), 0) AS volume_effect,
    coalesce(sum(n.units * (n.price - o.price)), 0) AS price_effect,
    coalesce(sum(n.units * (o.unit_cost - n.unit_cost)), 0) AS cost_effect,
    coalesce(sum(coalesce(n.margin, 0) - coalesce(o.margin, 0)) FILTER (n.price + o.price IS NULL), 0)
        AS range_effect
FROM (FROM months WHERE month = '2025-05') o
    FULL JOIN (FROM months WHERE month = '2025-06') n USING (channel, sku)
GROUP BY channel
"""


def cancellation_losses(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Compute the reported margin attributable to cancelled orders, per channel and seller."""
    return margins.cancellation_losses(
        get_orders_with_sellers(Dataset(spark, data_dir), window)
    )


CANCELLATION_LOSSES_SQL = f"""
WITH {sql.LINES_WITH_SELLER_CTES}
SELECT channel, seller, count(DISTINCT order_id) AS unique_orders,
    count(DISTINCT order_id) FILTER (status = 'cancelled') AS cancelled_orders,
    cancelled_orders / unique_orders * 100 AS cancel_pct, sum(margin) AS margin,
    coalesce(sum(margin) FILTER (status = 'cancelled'), 0) AS cancelled_margin,
    coalesce(sum(margin) FILTER (status != 'cancelled'), 0) AS net_margin
FROM named_lines GROUP BY channel, seller
"""


def approx_margin_quantiles(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Compute approximate line margin quantiles per channel, including negative margins."""
    dataset = Dataset(spark, data_dir)
    return margins.approx_margin_quantiles(dataset.records, dataset.items, window)
