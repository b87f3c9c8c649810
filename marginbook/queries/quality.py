"""Data quality queries for issues not covered by the report's four checks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marginbook.analytics import quality
from marginbook.operators.summary import get_reported_orders
from marginbook.queries import sql_parts as sql
from marginbook.queries.defaults import REPORT_DAY, WINDOW
from marginbook.sources.dataset import Dataset
from marginbook.window import ReportWindow


def seller_quality_scorecard(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Count line check failures per seller and compute margin excluding the failing lines."""
    data = Dataset(spark, data_dir)
    return quality.seller_quality_scorecard(
        data.records, data.items, data.sellers, window
    )


SELLER_QUALITY_SCORECARD_SQL = f"""
WITH {sql.LINES_WITH_SELLER_CTES}
SELECT seller, count(*) AS items_count, count(*) FILTER (qty <= 0) AS non_positive_qty,
    count(*) FILTER (margin < 0) AS negative_margin, count(*) FILTER (fails) AS failing_items,
    count(DISTINCT order_id) FILTER (fails) AS failing_orders,
    failing_items / items_count * 100 AS failing_pct,
    coalesce(sum(margin) FILTER (NOT fails), 0) AS clean_margin
FROM (SELECT *, qty <= 0 OR margin < 0 OR seller = 'UNKNOWN_SELLER' AS fails FROM named_lines)
GROUP BY seller
"""


def order_time_checks(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Find records whose timestamps are inconsistent with each other, the status or the report date."""
    return quality.order_time_checks(Dataset(spark, data_dir).records, as_of)


ORDER_TIME_CHECKS_SQL = " UNION ALL ".join(
    f"SELECT id, '{name}' AS check_name, external_id FROM order_records WHERE {condition}"
    for name, condition in {
        "update_before_order": "updated_at < date",
        "delivery_before_order": "delivered_at < date",
        "delivered_without_time": "status = 'delivered' AND delivered_at IS NULL",
        "time_without_delivered": "status != 'delivered' AND delivered_at IS NOT NULL",
        "future_order": "date::DATE > DATE '2025-06-30'",
    }.items()
)


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with a unit price below half or above twice the median for their SKU."""
    return quality.unit_price_outliers(Dataset(spark, data_dir).items)


UNIT_PRICE_OUTLIERS_SQL = """
WITH priced AS (
    SELECT *, (sign(revenue) * (((abs(revenue)::DECIMAL(30,2) * 200)::HUGEINT + qty)
        // (2 * qty::HUGEINT))::DECIMAL(30,0) * 0.01)::DECIMAL(18,2) AS unit_price
    FROM order_items WHERE qty > 0),
medians AS (
    SELECT sku, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY sku HAVING count(*) >= 10)
SELECT order_id, sku, qty, revenue, unit_price, median_price
FROM priced JOIN medians USING (sku)
WHERE median_price > 0 AND (unit_price * 2 < median_price OR unit_price > median_price * 2)
"""


def repeated_item_lines(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Find duplicate lines within reported orders and compute the excess margin they add."""
    data = Dataset(spark, data_dir)
    return quality.repeated_item_lines(data.records, data.items, window)


REPEATED_ITEM_LINES_SQL = f"""
WITH {sql.LINES_CTES}
SELECT order_id, sku, qty, revenue, cost, count(*) AS copies,
    sum(margin) - min(margin) AS excess_margin
FROM lines GROUP BY ALL HAVING count(*) > 1
"""


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order records by channel and arrival delay bucket."""
    return quality.late_record_audit(Dataset(spark, data_dir).records)


LATE_RECORD_AUDIT_SQL = """
WITH delays AS (
    SELECT channel, (epoch_us(max(date) OVER (ORDER BY id)) - epoch_us(date)) / 3600e6 AS hours
    FROM order_records),
counts AS (
    SELECT channel,
        CASE WHEN hours = 0 THEN 'on_time' WHEN hours <= 1 THEN 'within_hour'
             WHEN hours <= 24 THEN 'within_day' WHEN hours <= 168 THEN 'within_week'
             WHEN hours <= 720 THEN 'within_month' ELSE 'older' END AS lateness,
        count(*) AS record_count
    FROM delays GROUP BY ALL)
SELECT *, record_count / sum(record_count) OVER (PARTITION BY channel) * 100 AS channel_pct
FROM counts
"""


def seller_name_collisions(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Find sellers whose normalized names collide, which the summary either merges or splits."""
    data = Dataset(spark, data_dir)
    orders = get_reported_orders(data.records, data.items, window)
    return quality.seller_name_collisions(orders, data.sellers)


SELLER_NAME_COLLISIONS_SQL = rf"""
WITH {sql.LINES_CTES},
keyed AS (
    SELECT id AS seller_id, name,
        trim(regexp_replace(lower(nfc_normalize(name)), '[ \t\r\n]+', ' ', 'g'), ' ') AS name_key,
        count(*) OVER (PARTITION BY name) > 1 AS merged_in_report
    FROM sellers QUALIFY count(*) OVER (PARTITION BY name_key) > 1)
SELECT keyed.*, count(DISTINCT order_id) AS unique_orders, coalesce(sum(margin), 0) AS margin
FROM keyed LEFT JOIN lines USING (seller_id) GROUP BY ALL
"""


def audit_sample(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Return a deterministic, weighted sample of reported orders, stratified by channel and status."""
    data = Dataset(spark, data_dir)
    return quality.audit_sample(get_reported_orders(data.records, data.items, window))


AUDIT_SAMPLE_SQL = f"""
WITH {sql.LINES_CTES}
SELECT *, greatest(count(*) OVER (PARTITION BY channel, status) / 25, 1) AS weight
FROM (SELECT order_id, external_id, channel, status, sum(margin) AS margin FROM lines GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY channel, status ORDER BY sha256(external_id)) <= 25
"""
