"""Incremental jobs that process the order change feed and advance the report window."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from marginbook.analytics import fulfilment
from marginbook.operators.changes import get_winner_changes
from marginbook.plans import history, incremental, rolling, upsert
from marginbook.queries import sql_parts as sql
from marginbook.queries.defaults import WINDOW, get_output_store
from marginbook.sources.dataset import Dataset
from marginbook.window import ReportWindow

_PERIODS = f"""{sql.VERSIONS_CTE},
starts AS (
    SELECT id, updated_at AS valid_from, status
    FROM (SELECT DISTINCT ON (id, updated_at) * FROM versions ORDER BY change_id DESC NULLS LAST)
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY id ORDER BY updated_at)),
periods AS (
    SELECT *, lead(valid_from) OVER w AS valid_to, lead(status) OVER w AS next_status
    FROM starts WINDOW w AS (PARTITION BY id ORDER BY valid_from))"""


def order_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order records, then upsert the change feed into the table."""
    dataset = Dataset(spark, data_dir)
    store = get_output_store(spark, output_dir)
    upsert.write_records(store, dataset.records)
    upsert.merge_changes(store, dataset.changes)
    return upsert.read_merged_records(store.snapshot())


ORDER_UPSERT_SQL = f"""
WITH {sql.VERSIONS_CTE}
SELECT c.*, CASE WHEN r.id IS NULL THEN 'inserted' WHEN c IS NOT DISTINCT FROM r THEN 'unchanged'
                 ELSE 'updated' END AS merge_action
FROM current_records c LEFT JOIN order_records r ON r.id = c.id
"""


def incremental_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the summary, then refresh it incrementally with order changes and new line items."""
    dataset = Dataset(spark, data_dir)
    store = get_output_store(spark, output_dir)
    incremental.publish_summary(
        store, dataset.records, dataset.items, dataset.sellers, window
    )
    incremental.refresh_summary(
        store, f"after {window.as_of}", dataset.changes, dataset.added_items
    )
    return store.read(incremental.SUMMARY_TABLE)


INCREMENTAL_SUMMARY_REFRESH_SQL = f"""
WITH {sql.VERSIONS_CTE},
{sql.build_lines_ctes(sql.build_winners_subquery("current_records"), "(FROM order_items UNION ALL FROM item_additions)")}
SELECT channel, seller, {sql.SUMMARY_AGGREGATES} FROM {sql.build_seller_join_subquery("lines")} GROUP BY ALL
"""


def winner_change_feed(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Return the reported orders that the change feed adds, removes, replaces or revises."""
    dataset = Dataset(spark, data_dir)
    return get_winner_changes(dataset.records, dataset.changes, window)


WINNER_CHANGE_FEED_SQL = f"""
WITH {sql.VERSIONS_CTE}
SELECT coalesce(o.external_id, n.external_id) AS external_id,
    CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed'
         WHEN o.id != n.id THEN 'replaced' ELSE 'revised' END AS change_type,
    o.id AS old_id, o.status AS old_status, n.id AS new_id, n.status AS new_status
FROM {sql.build_winners_subquery()} o
    FULL JOIN {sql.build_winners_subquery("current_records")} n ON n.external_id = o.external_id
WHERE o IS DISTINCT FROM n
"""


def order_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each record's status history (SCD Type 2), then merge in the change feed."""
    dataset = Dataset(spark, data_dir)
    store = get_output_store(spark, output_dir)
    history.initialize_history(store, dataset.records)
    history.update_history(store, dataset.changes)
    return store.read(history.HISTORY_TABLE)


ORDER_STATUS_HISTORY_SQL = f"""
WITH {_PERIODS} SELECT id, valid_from, valid_to, status, valid_to IS NULL AS is_current FROM periods
"""


def status_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and duration of transitions between each pair of statuses."""
    dataset = Dataset(spark, data_dir)
    return fulfilment.status_transition_times(dataset.records, dataset.changes)


STATUS_TRANSITION_TIMES_SQL = f"""
WITH {_PERIODS}
SELECT status AS from_status, next_status AS to_status, count(*) AS transitions,
    count(DISTINCT id) AS record_count, avg(hours) AS mean_hours, max(hours) AS max_hours
FROM (SELECT *, (epoch_us(valid_to) - epoch_us(valid_from)) / 3600e6 AS hours FROM periods)
WHERE valid_to IS NOT NULL GROUP BY ALL
"""


def window_roll_forward(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the export, advance its window by one week, and count the lines removed and added."""
    dataset = Dataset(spark, data_dir)
    store = get_output_store(spark, output_dir)
    rolling.write_lines(store, dataset.records, dataset.items, window)
    previous_snapshot = store.snapshot()
    next_window = ReportWindow(window.as_of + timedelta(weeks=1), window.days)
    rolling.roll_forward(store, dataset.records, dataset.items, next_window)
    return rolling.count_line_changes(previous_snapshot, store.snapshot())


WINDOW_ROLL_FORWARD_SQL = f"""
WITH marked AS (
    SELECT channel, revenue - cost AS margin, id IN (SELECT id FROM {sql.build_winners_subquery()}) AS won,
        id IN (SELECT id FROM {sql.build_winners_subquery(since="2025-04-08")}) AS wins
    FROM order_records JOIN order_items ON order_id = id)
SELECT channel, count(*) FILTER (won) AS items_before,
    count(*) FILTER (won AND NOT wins) AS items_removed,
    count(*) FILTER (wins AND NOT won) AS items_added, count(*) FILTER (wins) AS items_after,
    coalesce(sum(margin) FILTER (wins), 0) AS margin_after
FROM marked WHERE won OR wins GROUP BY ALL
"""
