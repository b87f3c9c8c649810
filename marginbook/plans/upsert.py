"""Maintain a table of order records by upserting from the change feed."""

from pyspark.sql import DataFrame

from marginbook.operators.changes import filter_newer_changes, to_versions
from marginbook.runtime.scratch import scratch_scope
from marginbook.schemas import ORDER_CHANGES, ORDERS
from marginbook.sources.store import Snapshot, TableStore

_TABLE = "order_records"
_RECORD_EXPR = f"struct({', '.join(ORDERS.columns)})"
_PREVIOUS_RECORD_EXPR = (
    f"struct({', '.join(f'previous.{name}' for name in ORDERS.columns)})"
)


def write_records(store: TableStore, records: DataFrame) -> None:
    """Overwrite the table with a full load of `records`."""
    # `loaded` is null until the change feed updates a row, then holds the row's original values.
    initial_records = to_versions(records).selectExpr(
        *ORDER_CHANGES.columns,
        f"CAST(NULL AS {ORDERS.schema.simpleString()}) AS loaded",
        "'unchanged' AS merge_action",
    )
    with store.update() as update:
        update.replace(_TABLE, initial_records, bucket_by="id")


def merge_changes(store: TableStore, changes: DataFrame) -> None:
    """Upsert a batch of changes, reading and writing only the affected buckets.

    Stale and redelivered changes are ignored, so the merge is idempotent.
    """
    with scratch_scope(), store.update() as update:
        merged = (
            filter_newer_changes(update.read_near(_TABLE, changes), changes)
            .selectExpr(
                *ORDER_CHANGES.columns,
                f"""CASE WHEN previous.change_id IS NOT NULL THEN previous.loaded
                         WHEN previous IS NOT NULL THEN {_PREVIOUS_RECORD_EXPR} END AS loaded""",
            )
            .selectExpr(
                "*",
                f"""CASE WHEN loaded IS NULL THEN 'inserted'
                         WHEN loaded = {_RECORD_EXPR} THEN 'unchanged'
                         ELSE 'updated' END AS merge_action""",
            )
        )
        update.upsert(_TABLE, merged, ["id"])


def read_merged_records(snapshot: Snapshot) -> DataFrame:
    """Return the current records, with `merge_action` relative to the full load by `write_records`."""
    return snapshot.read(_TABLE).select(*ORDERS.columns, "merge_action")
