"""Queries for the report's intermediate results, used to trace a metric back to its source rows."""

from pyspark.sql import DataFrame, SparkSession

from marginbook.operators import checks, dedup, funnel, lines
from marginbook.queries import sql_parts as sql
from marginbook.queries.defaults import WINDOW
from marginbook.sources.dataset import Dataset
from marginbook.window import ReportWindow

_EXPORT = (
    f"WITH {sql.LINES_WITH_SELLER_CTES} SELECT {sql.LINE_COLUMNS} FROM named_lines"
)


def _build_order_lines(data: Dataset, window: ReportWindow) -> DataFrame:
    return lines.order_lines(data.records, data.items, data.sellers, window)


def trailing_days(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Return the order records in the report window, before deduplication."""
    return dedup.filter_to_window(Dataset(spark, data_dir).records, window)


TRAILING_DAYS_SQL = "SELECT * FROM order_records WHERE date >= DATE '2025-06-30' - 90"


def line_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a margin column to the raw order lines."""
    return lines.line_margin(Dataset(spark, data_dir).items)


LINE_MARGIN_SQL = "SELECT *, revenue - cost AS margin FROM order_items"


def join_items(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Join deduplicated orders to their lines, keeping all order columns."""
    data = Dataset(spark, data_dir)
    return lines.join_items(dedup.select_winners(data.records, window), data.items)


JOIN_ITEMS_SQL = f"SELECT * EXCLUDE (id) FROM order_items JOIN {sql.build_winners_subquery()} ON id = order_id"


def join_sellers(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Enrich deduplicated orders with the seller name used in the report."""
    data = Dataset(spark, data_dir)
    return lines.join_sellers(dedup.select_winners(data.records, window), data.sellers)


JOIN_SELLERS_SQL = (
    f"SELECT * FROM {sql.build_seller_join_subquery(sql.build_winners_subquery())}"
)


def distinct_orders(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Return the distinct orders in the order lines export."""
    data = Dataset(spark, data_dir)
    export_lines = lines.get_winner_lines(data.records, data.items, window)
    return lines.get_distinct_orders(export_lines, ["external_id", "status"])


DISTINCT_ORDERS_SQL = (
    f"WITH {sql.LINES_CTES} SELECT DISTINCT order_id, external_id, status FROM lines"
)


def align_stages(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Return funnel counts by channel, including all five stages for each channel."""
    data = Dataset(spark, data_dir)
    orders = lines.select_winners_with_lines(data.records, data.items, window)
    return funnel.align_stages(
        funnel.count_by_status(orders, by=["channel"]), by=["channel"]
    )


ALIGN_STAGES_SQL = f"""
WITH {sql.LINES_CTES}, {sql.STAGES_CTE},
slots AS (SELECT DISTINCT channel, unnest([1, 2, 3, 4, 5]) AS stage_pos FROM lines)
SELECT channel, stage_pos, status, count(DISTINCT order_id) AS order_count
FROM slots JOIN stages USING (stage_pos) LEFT JOIN lines USING (channel, status) GROUP BY ALL
"""


def non_positive_qty(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Find export lines with a quantity of zero or less."""
    return checks.non_positive_qty(_build_order_lines(Dataset(spark, data_dir), window))


NON_POSITIVE_QTY_SQL = f"{_EXPORT} WHERE qty <= 0"


def negative_margin(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Find export lines with a negative margin."""
    return checks.negative_margin(_build_order_lines(Dataset(spark, data_dir), window))


NEGATIVE_MARGIN_SQL = f"{_EXPORT} WHERE margin < 0"


def unknown_seller(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Find export lines with no matching seller."""
    return checks.unknown_seller(_build_order_lines(Dataset(spark, data_dir), window))


UNKNOWN_SELLER_SQL = f"{_EXPORT} WHERE seller = 'UNKNOWN_SELLER'"


def lines_for_orders(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Return all export lines of orders with a negative-margin line, to review each loss in context."""
    data = Dataset(spark, data_dir)
    items = lines.lines_for_orders(data.items, checks.negative_margin(data.items))
    return lines.order_lines(data.records, items, data.sellers, window)


LINES_FOR_ORDERS_SQL = (
    f"{_EXPORT} QUALIFY bool_or(margin < 0) OVER (PARTITION BY order_id)"
)
