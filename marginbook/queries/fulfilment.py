"""Fulfilment jobs: order counts, funnel progression and delivery lead times."""

from pyspark.sql import DataFrame, SparkSession

from marginbook.analytics import fulfilment
from marginbook.operators.dedup import select_winners
from marginbook.operators.lines import join_sellers, select_winners_with_lines
from marginbook.plans.sketches import estimate_orders, write_daily_sketches
from marginbook.queries import sql_parts as sql
from marginbook.queries.defaults import WINDOW, get_output_store
from marginbook.sources.dataset import Dataset
from marginbook.window import ReportWindow


def status_counts(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Count reported orders by status, including statuses excluded from the funnel."""
    dataset = Dataset(spark, data_dir)
    return fulfilment.all_status_counts(
        select_winners_with_lines(dataset.records, dataset.items, window)
    )


STATUS_COUNTS_SQL = f"""
WITH {sql.LINES_CTES}, {sql.STAGES_CTE}
SELECT status, count(DISTINCT order_id) AS order_count, stage_pos IS NOT NULL AS in_funnel
FROM lines LEFT JOIN stages USING (status) GROUP BY ALL
"""


def weekly_reached_funnel(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Count orders that reached or passed each funnel stage, per order week and channel."""
    dataset = Dataset(spark, data_dir)
    orders = select_winners_with_lines(dataset.records, dataset.items, window)
    return fulfilment.weekly_reached_funnel(orders)


WEEKLY_REACHED_FUNNEL_SQL = f"""
WITH {sql.LINES_CTES}, {sql.STAGES_CTE},
counted AS (
    SELECT DISTINCT order_id, date_trunc('week', date)::DATE AS week_start, channel,
        stage_pos AS now_at
    FROM lines JOIN stages USING (status))
SELECT week_start, channel, stage_pos, status, count(*) FILTER (now_at = stage_pos) AS order_count,
    count(*) FILTER (now_at >= stage_pos) AS reached, reached / count(*) * 100 AS reached_pct
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS stage_pos FROM counted) JOIN stages USING (stage_pos)
GROUP BY week_start, channel, stage_pos, status
"""


def delivery_lead_times(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Compute the mean and exact percentiles of delivery lead time per channel and seller."""
    dataset = Dataset(spark, data_dir)
    return fulfilment.delivery_lead_times(
        join_sellers(select_winners(dataset.records, window), dataset.sellers)
    )


DELIVERY_LEAD_TIMES_SQL = f"""
WITH waits AS (
    SELECT channel, seller,
        list_sort(list((epoch_us(delivered_at) - epoch_us(date)) // 1000000)) AS seconds
    FROM {sql.build_seller_join_subquery(sql.build_winners_subquery())} WHERE delivered_at >= date GROUP BY ALL)
SELECT channel, seller, len(seconds) AS deliveries, list_avg(seconds) AS mean_seconds,
    seconds[(deliveries * 50 + 99) // 100] AS p50_seconds,
    seconds[(deliveries * 90 + 99) // 100] AS p90_seconds,
    seconds[(deliveries * 99 + 99) // 100] AS p99_seconds
FROM waits
"""


def delivery_curve(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Estimate the share of orders delivered within N days (Kaplan-Meier), censoring open orders."""
    return fulfilment.delivery_curve(
        select_winners(Dataset(spark, data_dir).records, window), window.as_of
    )


DELIVERY_CURVE_SQL = f"""
WITH waits AS (
    SELECT channel, coalesce(delivered_at < DATE '2025-07-01', false) AS arrived,
        if(arrived, delivered_at::DATE, DATE '2025-06-30') - date::DATE AS waited
    FROM {sql.build_winners_subquery()}
    WHERE delivered_at >= date
        OR (delivered_at IS NULL AND status IN ('created', 'paid', 'prod_started', 'shipped'))),
steps AS (
    SELECT channel, days::INT AS days, count(*) AS waiting,
        count(*) FILTER (arrived AND waited = days) AS deliveries
    FROM (SELECT *, unnest(range(waited + 1)) AS days FROM waits)
    GROUP BY channel, days HAVING deliveries > 0)
SELECT *, 100 - 100 * product(1 - deliveries / waiting) OVER (PARTITION BY channel ORDER BY days)
    AS delivered_pct
FROM steps
"""


def daily_open_backlog(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Compute the open order backlog per channel for each day of the window, regardless of order age."""
    dataset = Dataset(spark, data_dir)
    return fulfilment.daily_open_backlog(
        dataset.records, dataset.items, window.cutoff, window.as_of
    )


DAILY_OPEN_BACKLOG_SQL = f"""
WITH spans AS (
    SELECT channel, date::DATE AS opened,
        CASE WHEN delivered_at IS NOT NULL THEN delivered_at
             WHEN status IN ('created', 'paid', 'prod_started', 'shipped') THEN 'infinity'
             ELSE updated_at END::DATE AS closed,
        count(DISTINCT id) AS orders, sum(revenue) AS revenue
    FROM {sql.build_winners_subquery(since=None)} LEFT JOIN order_items ON order_id = id GROUP BY ALL),
days AS (SELECT *, DATE '2025-04-01' + unnest(range(91))::INT AS backlog_day FROM spans)
SELECT backlog_day, channel, coalesce(sum(orders) FILTER (is_open), 0)::BIGINT AS open_orders,
    coalesce(sum(revenue) FILTER (is_open), 0) AS open_revenue
FROM (SELECT *, opened <= backlog_day AND closed > backlog_day AS is_open FROM days) GROUP BY ALL
"""


def approx_distinct_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an HLL sketch per day and channel, then estimate distinct orders from the sketches."""
    store = get_output_store(spark, output_dir)
    write_daily_sketches(store, Dataset(spark, data_dir).records)
    return estimate_orders(store.snapshot())
