"""Queries that build individual margin report tables or publish the full report."""

from pyspark.sql import DataFrame, SparkSession

from marginbook.operators import checks, funnel, summary
from marginbook.operators.lines import (
    number_lines,
    select_winners_with_lines,
    get_winner_lines,
)
from marginbook.plans.exports import export_order_lines, export_violations
from marginbook.plans.report import publish_report, get_report_metrics
from marginbook.plans.sql_script import ORDER_LINES_SCRIPT, run_script
from marginbook.queries import sql_parts as sql
from marginbook.queries.defaults import (
    REPORT_DAY,
    WINDOW,
    get_orders_with_sellers,
    get_output_store,
)
from marginbook.sources.dataset import Dataset
from marginbook.window import ReportWindow

LAST_30_DAYS = ReportWindow(REPORT_DAY, days=30)


def order_lines_export(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the lines of recent, deduplicated orders with seller name and margin."""
    data = Dataset(spark, data_dir)
    store = get_output_store(spark, output_dir)
    return export_order_lines(store, data.records, data.items, data.sellers, window)


ORDER_LINES_EXPORT_SQL = (
    f"WITH {sql.LINES_WITH_SELLER_CTES} SELECT {sql.LINE_COLUMNS} FROM named_lines"
)


def sql_script_export(
    spark: SparkSession, data_dir: str, window: ReportWindow = LAST_30_DAYS
) -> DataFrame:
    """Compute the order lines export using a SQL script parameterized by the report window."""
    data = Dataset(spark, data_dir)
    return run_script(
        ORDER_LINES_SCRIPT, data.records, data.items, data.sellers, window
    )


SQL_SCRIPT_EXPORT_SQL = f"""
WITH {sql.build_lines_ctes(sql.build_winners_subquery(since="2025-05-31"))}
SELECT {sql.LINE_COLUMNS} FROM {sql.build_seller_join_subquery("lines")}
"""


def order_lines_sorted(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Number the export lines in the report's sort order, for pagination."""
    data = Dataset(spark, data_dir)
    lines = get_winner_lines(data.records, data.items, window)
    return number_lines(
        lines.select("order_id", "date", "external_id", "sku", "qty", "revenue", "cost")
    )


ORDER_LINES_SORTED_SQL = f"""
WITH {sql.LINES_CTES}
SELECT row_number() OVER (ORDER BY date DESC, external_id, sku, qty, revenue, cost) AS row_pos,
    order_id, date, external_id, sku, qty, revenue, cost
FROM lines
"""


def seller_summary(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Aggregate revenue, cost, margin, line and order counts by channel and seller, highest margin first."""
    orders = get_orders_with_sellers(Dataset(spark, data_dir), window)
    return summary.sort_summary(summary.build_seller_summary(orders))


SELLER_SUMMARY_SQL = f"""
WITH {sql.LINES_WITH_SELLER_CTES}
SELECT *, row_number() OVER (ORDER BY margin DESC, channel, seller) AS summary_pos
FROM (SELECT channel, seller, {sql.SUMMARY_AGGREGATES} FROM named_lines GROUP BY ALL)
"""


def channel_margin(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Compute total margin per sales channel."""
    data = Dataset(spark, data_dir)
    return summary.channel_margin(
        summary.get_reported_orders(data.records, data.items, window)
    )


CHANNEL_MARGIN_SQL = f"WITH {sql.LINES_CTES} SELECT channel, sum(margin) AS margin FROM lines GROUP BY ALL"


def status_funnel(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Count reported orders in each of the five funnel stages, with step and total conversion rates."""
    data = Dataset(spark, data_dir)
    return funnel.status_funnel(
        select_winners_with_lines(data.records, data.items, window)
    )


STATUS_FUNNEL_SQL = f"""
WITH {sql.LINES_CTES}, {sql.STAGES_CTE},
counts AS (
    SELECT stage_pos, status, count(DISTINCT order_id) AS order_count
    FROM stages LEFT JOIN lines USING (status) GROUP BY ALL),
rates AS (
    SELECT *,
        coalesce(order_count / nullif(lag(order_count, 1, order_count) OVER w, 0) * 100, 0)
            AS step_conv_pct,
        order_count / nullif(first(order_count) OVER w, 0) * 100 AS total_conv_pct
    FROM counts WINDOW w AS (ORDER BY stage_pos))
SELECT *, printf('%.1f%%', step_conv_pct) AS step_conv_label,
    printf('%.1f%%', total_conv_pct) AS total_conv_label
FROM rates
"""


def check_summary(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Return the number of failing lines and a pass flag for each of the four checks."""
    orders = get_orders_with_sellers(
        Dataset(spark, data_dir), window, *checks.failure_count_aggregates()
    )
    return checks.check_summary(orders)


_VIOLATIONS = f"""{sql.LINES_WITH_SELLER_CTES},
violations AS (
    SELECT 'non_positive_qty' AS check_name, * FROM named_lines WHERE qty <= 0
    UNION ALL SELECT 'negative_margin', * FROM named_lines WHERE margin < 0
    UNION ALL SELECT 'unknown_seller', * FROM named_lines WHERE seller = 'UNKNOWN_SELLER'
    UNION ALL SELECT 'duplicate_external_id', * FROM named_lines
        QUALIFY count(DISTINCT order_id) OVER (PARTITION BY external_id) > 1)"""

CHECK_SUMMARY_SQL = f"""
WITH {_VIOLATIONS},
checks(check_pos, check_name) AS (VALUES
    (1, 'non_positive_qty'), (2, 'negative_margin'), (3, 'unknown_seller'),
    (4, 'duplicate_external_id'))
SELECT check_pos, check_name, count(order_id) AS violations, count(order_id) = 0 AS passed
FROM checks LEFT JOIN violations USING (check_name) GROUP BY ALL
"""


def check_violations(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the failing lines with all their columns, once per failed check."""
    data = Dataset(spark, data_dir)
    store = get_output_store(spark, output_dir)
    return export_violations(store, data.records, data.items, data.sellers, window)


CHECK_VIOLATIONS_SQL = (
    f"WITH {_VIOLATIONS} SELECT check_name, {sql.LINE_COLUMNS} FROM violations"
)


def report_sink(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish all six report tables together and return their row counts and margin totals."""
    data = Dataset(spark, data_dir)
    store = get_output_store(spark, output_dir)
    publish_report(store, data.records, data.items, data.sellers, window)
    return get_report_metrics(store.snapshot())


REPORT_FIGURES = f"""
SELECT unnest(['order_lines', 'summary', 'channel_margin', 'funnel', 'check_summary',
               'check_violations']) AS table_name,
    unnest([count(*), count(DISTINCT (channel, seller)), count(DISTINCT channel), 5, 4,
            coalesce(sum(failed), 0)])::BIGINT AS row_count,
    unnest(repeat([coalesce(sum(margin), 0)], 3) || [NULL, NULL, coalesce(sum(failed * margin), 0)])
        AS margin
FROM (SELECT *, (qty <= 0)::INT + (margin < 0)::INT + (seller = 'UNKNOWN_SELLER')::INT AS failed
      FROM {sql.build_seller_join_subquery("lines")})
"""

REPORT_SINK_SQL = f"WITH {sql.LINES_CTES} {REPORT_FIGURES}"
