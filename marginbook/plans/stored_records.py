"""Bucketed order record storage, so a batch reads only affected buckets and writes only changed rows.

One table tracks the latest version of each record id and the order it belongs to. The other holds
the deduplication candidates for each order. A batch appends its versions to both, and readers
select the latest version (merge-on-read).
"""

from pyspark.sql import DataFrame

from marginbook.operators.changes import (
    filter_newer_changes,
    to_versions,
    get_affected_keys,
    compare_winners,
)
from marginbook.operators.dedup import filter_to_window
from marginbook.operators.skew import semi_join
from marginbook.runtime.scratch import stage
from marginbook.runtime.session import run_concurrently
from marginbook.schemas import ORDER_CHANGES
from marginbook.sources.store import Update
from marginbook.window import ReportWindow

_BY_ID_TABLE = "records_by_id"
_BY_ORDER_TABLE = "records_by_order"
_BY_ID_COLUMNS = ("id", "external_id", "updated_at", "change_id")


def initialize_records(
    update: Update, records: DataFrame, window: ReportWindow
) -> None:
    """Overwrite both tables from `records` and save the `window` used for deduplication."""
    versions = to_versions(records)
    tables = {
        _BY_ID_TABLE: versions.select(*_BY_ID_COLUMNS),
        _BY_ORDER_TABLE: filter_to_window(versions, window),
    }
    bucket_keys = {_BY_ID_TABLE: "id", _BY_ORDER_TABLE: "external_id"}
    run_concurrently(
        update.spark,
        lambda name: update.replace(name, tables[name], bucket_by=bucket_keys[name]),
        tables,
    )
    update.notes["window"] = window.to_json()


def apply_changes(
    update: Update, changes: DataFrame, also_ids: DataFrame | None = None
) -> DataFrame:
    """Append newer changes and return the `old` and `new` winning record of each affected order.

    Orders with a record in `also_ids` are also treated as affected.
    """
    newer_changes = stage(
        filter_newer_changes(
            update.read_near(_BY_ID_TABLE, changes), changes, versioned=True
        ),
        "accepted-changes",
    )
    affected_keys = get_affected_keys(newer_changes)
    if also_ids is not None:
        extra_records = semi_join(
            update.read_near(_BY_ID_TABLE, also_ids), also_ids, "id"
        )
        affected_keys = stage(
            affected_keys.union(extra_records.select("external_id")), "touched-keys"
        )
    window = ReportWindow.from_json(update.notes["window"])
    winners = compare_winners(
        update.read_near(_BY_ORDER_TABLE, affected_keys),
        newer_changes,
        window,
        affected_keys,
        versioned=True,
    )

    versions = newer_changes.select(*ORDER_CHANGES.columns)
    # When a record's order key changes, write a tombstone under the old key. Its null date
    # excludes it from every report window.
    tombstones = newer_changes.filter(
        "previous IS NOT NULL AND NOT previous.external_id <=> external_id"
    ).select("id", "previous.external_id", "updated_at", "change_id")
    tables = {
        _BY_ID_TABLE: versions.select(*_BY_ID_COLUMNS),
        _BY_ORDER_TABLE: versions.unionByName(tombstones, allowMissingColumns=True),
    }
    run_concurrently(
        update.spark, lambda name: update.append(name, tables[name]), tables
    )
    return winners
