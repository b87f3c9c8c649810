"""Maintain the status history (SCD Type 2) of each order record."""

from pyspark.sql import DataFrame

from marginbook.operators.changes import build_status_periods, to_status_versions
from marginbook.operators.skew import semi_join
from marginbook.runtime.scratch import scratch_scope
from marginbook.sources.store import TableStore

HISTORY_TABLE = "status_history"

# A late-arriving change may split a period and cannot be applied from periods alone, so all versions are kept too.
_VERSIONS_TABLE = "status_versions"


def initialize_history(store: TableStore, records: DataFrame) -> None:
    """Reset the history to one open period per record."""
    open_periods = records.selectExpr(
        "id",
        "updated_at AS valid_from",
        "CAST(NULL AS timestamp_ntz) AS valid_to",
        "status",
    )
    with store.update() as update:
        update.replace(_VERSIONS_TABLE, to_status_versions(records), bucket_by="id")
        update.replace(HISTORY_TABLE, _to_history_rows(open_periods), bucket_by="id")


def update_history(store: TableStore, changes: DataFrame) -> None:
    """Merge changes, including late-arriving ones, into the history, recomputing only the affected records."""
    with scratch_scope(), store.update() as update:
        update.append(_VERSIONS_TABLE, to_status_versions(changes))
        periods = build_status_periods(
            semi_join(update.read_near(_VERSIONS_TABLE, changes), changes, "id")
        )
        update.upsert(HISTORY_TABLE, _to_history_rows(periods), ["id"])


def _to_history_rows(periods: DataFrame) -> DataFrame:
    return periods.selectExpr(
        "id", "valid_from", "valid_to", "status", "valid_to IS NULL AS is_current"
    )
