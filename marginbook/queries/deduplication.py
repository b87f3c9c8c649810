"""Jobs that deduplicate order records and audit what deduplication drops."""

from pyspark.sql import DataFrame, SparkSession

from marginbook.analytics import dedup_audits
from marginbook.operators.dedup import (
    add_priority_rank,
    record_priority,
    find_duplicate_key_rows,
    filter_to_window,
    select_winners,
)
from marginbook.queries import sql_parts as sql
from marginbook.queries.defaults import WINDOW
from marginbook.sources.dataset import Dataset
from marginbook.window import ReportWindow

_RANKED = f"""ranked AS (
    SELECT *, row_number() OVER (PARTITION BY external_id ORDER BY {sql.PRIORITY_ORDER}) AS rn
    FROM order_records WHERE date >= DATE '2025-04-01')"""

_LINE_TOTALS = """line_totals AS (
    SELECT order_id, count(*) AS items, sum(revenue - cost) AS margin FROM order_items GROUP BY ALL)"""


def record_priority_rank(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Rank the records in the report window by priority within each order."""
    recent_records = filter_to_window(Dataset(spark, data_dir).records, window)
    return add_priority_rank(recent_records, "external_id", record_priority())


RECORD_PRIORITY_RANK_SQL = f"WITH {_RANKED} SELECT * FROM ranked"


def best_order_records(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Return each order's highest-priority record in the report window, with or without lines."""
    return select_winners(Dataset(spark, data_dir).records, window)


BEST_ORDER_RECORDS_SQL = f"SELECT * FROM {sql.build_winners_subquery()}"


def repeated_external_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with a duplicate order key across the full history."""
    return find_duplicate_key_rows(Dataset(spark, data_dir).records, "external_id")


REPEATED_EXTERNAL_IDS_SQL = """
SELECT *, count(*) OVER (PARTITION BY external_id) AS key_records
FROM order_records QUALIFY key_records > 1
"""


def duplicate_order_lines(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Return lines in the report window that would fail the duplicate check without deduplication."""
    dataset = Dataset(spark, data_dir)
    return dedup_audits.find_duplicate_order_lines(
        dataset.records, dataset.items, window
    )


DUPLICATE_ORDER_LINES_SQL = """
SELECT order_id, external_id, sku, qty, revenue, cost, revenue - cost AS margin
FROM order_records JOIN order_items ON order_id = id WHERE date >= DATE '2025-04-01'
QUALIFY count(DISTINCT id) OVER (PARTITION BY external_id) > 1
"""


def dedup_decisions(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Return the winning record, deciding rule and field conflicts for each order with duplicates."""
    return dedup_audits.dedup_decisions(Dataset(spark, data_dir).records, window)


DEDUP_DECISIONS_SQL = f"""
WITH {_RANKED}
SELECT external_id, count(*) AS record_count, a.id AS winner_id, b.id AS runner_up_id,
    CASE WHEN a.delivered_at IS NOT NULL AND b.delivered_at IS NULL THEN 'has_delivery'
         WHEN a.delivered_at > b.delivered_at THEN 'later_delivery'
         WHEN a.updated_at > b.updated_at THEN 'later_update' ELSE 'lower_id' END AS decided_by,
    count(DISTINCT r.channel) > 1 AS channel_conflict,
    count(DISTINCT coalesce(r.seller_id::VARCHAR, '')) > 1 AS seller_conflict,
    count(DISTINCT r.status) > 1 AS status_conflict
FROM ranked r JOIN ranked a USING (external_id) JOIN ranked b USING (external_id)
WHERE a.rn = 1 AND b.rn = 2 GROUP BY ALL
"""


def margin_reconciliation(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Reconcile raw line totals by outcome: reported, superseded, outside the window or orphaned."""
    dataset = Dataset(spark, data_dir)
    return dedup_audits.margin_reconciliation(dataset.records, dataset.items, window)


MARGIN_RECONCILIATION_SQL = f"""
WITH {_RANKED},
outcomes(outcome) AS (VALUES ('orphan'), ('outside_window'), ('superseded'), ('reported')),
classed AS (
    SELECT i.*, CASE WHEN r.id IS NULL THEN 'orphan' WHEN rn IS NULL THEN 'outside_window'
                     WHEN rn > 1 THEN 'superseded' ELSE 'reported' END AS outcome
    FROM order_items i LEFT JOIN order_records r ON r.id = order_id
        LEFT JOIN ranked ON ranked.id = order_id)
SELECT outcome, count(order_id) AS items_count, count(DISTINCT order_id) AS order_ids,
    coalesce(sum(revenue), 0) AS revenue, coalesce(sum(cost), 0) AS cost,
    coalesce(sum(revenue - cost), 0) AS margin
FROM outcomes LEFT JOIN classed USING (outcome) GROUP BY ALL
"""


def winners_without_lines(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Return orders missing from the report because their winning record has no lines."""
    dataset = Dataset(spark, data_dir)
    return dedup_audits.winners_without_lines(dataset.records, dataset.items, window)


WINNERS_WITHOUT_LINES_SQL = f"""
WITH {_RANKED}, {_LINE_TOTALS},
fallbacks AS (
    SELECT DISTINCT ON (external_id) * FROM ranked JOIN line_totals ON order_id = id ORDER BY rn)
SELECT external_id, w.id AS order_id, f.id AS fallback_id, coalesce(items, 0) AS fallback_items,
    coalesce(margin, 0) AS fallback_margin
FROM ranked w LEFT JOIN fallbacks f USING (external_id)
WHERE w.rn = 1 AND w.id NOT IN (SELECT order_id FROM order_items)
"""


def cutoff_changed_winners(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Return reported orders whose highest-priority record is excluded by the window cutoff."""
    dataset = Dataset(spark, data_dir)
    return dedup_audits.cutoff_changed_winners(dataset.records, dataset.items, window)


CUTOFF_CHANGED_WINNERS_SQL = f"""
WITH {_LINE_TOTALS}
SELECT external_id, w.id AS window_id, w.status AS window_status, o.id AS overall_id,
    o.status AS overall_status, coalesce(margin, 0) AS window_margin
FROM {sql.build_winners_subquery()} w JOIN {sql.build_winners_subquery(since=None)} o USING (external_id)
    LEFT JOIN line_totals ON order_id = w.id
WHERE w.id != o.id
"""


def duplicate_order_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster orders duplicated under different keys, including transitive matches."""
    dataset = Dataset(spark, data_dir)
    return dedup_audits.duplicate_order_clusters(dataset.records, dataset.items)


DUPLICATE_ORDER_CLUSTERS_SQL = """
WITH RECURSIVE contents AS (
    SELECT id, external_id, date, seller_id, list_sort(list((sku, qty, revenue, cost))) AS lines
    FROM order_records JOIN order_items ON order_id = id GROUP BY ALL),
links AS (
    SELECT DISTINCT a.external_id AS here, b.external_id AS there
    FROM contents a JOIN contents b USING (date, seller_id, lines)
    WHERE a.external_id != b.external_id),
reach(here, there) AS (
    SELECT * FROM links
    UNION SELECT reach.here, links.there FROM reach JOIN links ON links.here = reach.there)
SELECT id, external_id, min(id) OVER w AS cluster_id, count(*) OVER w AS cluster_records,
    count(DISTINCT external_id) OVER w AS cluster_keys
FROM order_records JOIN (SELECT here, min(there) AS root FROM reach GROUP BY ALL) ON here = external_id
WINDOW w AS (PARTITION BY root)
"""
