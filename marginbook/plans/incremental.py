"""Maintain the channel and seller summary incrementally.

Alongside the summary, the store holds the current records and the line totals per record. For each
order affected by a delivery, the old winning record's metrics are subtracted and the new one's are
added. Only the buckets containing those orders are read, and only the delivered data is appended.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.operators.changes import to_signed_deltas
from marginbook.operators.dedup import select_winners
from marginbook.operators.lines import join_sellers
from marginbook.operators.summary import (
    WINNER_COLUMNS,
    apply_summary_deltas,
    aggregate_record_totals,
    build_seller_summary,
)
from marginbook.plans.stored_records import apply_changes, initialize_records
from marginbook.runtime.scratch import scratch_scope, stage
from marginbook.sources.store import TableStore
from marginbook.window import ReportWindow

SUMMARY_TABLE = "summary"

_TOTALS_TABLE = "record_totals"
_SELLERS_TABLE = "sellers"

log = logging.getLogger(__name__)


def publish_summary(
    store: TableStore,
    records: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    window: ReportWindow,
) -> None:
    """Fully rebuild the summary. Seller names and the window stay fixed until the next full rebuild."""
    with store.update() as update:
        initialize_records(update, records, window)
        update.replace(_TOTALS_TABLE, aggregate_record_totals(items), bucket_by="id")
        update.replace(_SELLERS_TABLE, sellers)
        orders = select_winners(records, window).join(update.read(_TOTALS_TABLE), "id")
        update.replace(
            SUMMARY_TABLE,
            build_seller_summary(join_sellers(orders, update.read(_SELLERS_TABLE))),
        )
        update.notes["deliveries"] = []


def refresh_summary(
    store: TableStore, delivery_id: str, changes: DataFrame, added_items: DataFrame
) -> None:
    """Apply one delivery of record changes and new lines. Idempotent per `delivery_id`."""
    previous_snapshot = store.snapshot()
    if delivery_id in previous_snapshot.notes.get("deliveries", []):
        log.info("delivery %s is already part of the summary", delivery_id)
        return
    with scratch_scope(), store.update() as update:
        added_totals = update.append(
            _TOTALS_TABLE, aggregate_record_totals(added_items)
        )
        winner_pairs = apply_changes(update, changes, also_ids=added_totals)
        affected_orders = stage(
            winner_pairs.select(_summary_fields("old"), _summary_fields("new")),
            "touched-orders",
        )
        old_totals = previous_snapshot.read_near(
            _TOTALS_TABLE, to_signed_deltas(affected_orders)
        )
        summary = update.read(SUMMARY_TABLE)
        sellers = update.read(_SELLERS_TABLE)
        update.replace(
            SUMMARY_TABLE,
            apply_summary_deltas(
                summary, affected_orders, old_totals, added_totals, sellers
            ),
        )
        update.notes["deliveries"].append(delivery_id)


def _summary_fields(struct_column: str) -> Column:
    fields = [F.col(struct_column)[name].alias(name) for name in WINNER_COLUMNS]
    return F.when(F.col(struct_column).isNotNull(), F.struct(*fields)).alias(
        struct_column
    )
