"""Apply a change data capture (CDC) feed to order records.

A record's current version is the one with the latest `updated_at`. Ties go to the highest
`change_id`, which is null for stored rows that did not come from the feed. This rule depends only
on row values, so redelivery, arrival order and batching do not affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.operators.dedup import (
    PRIORITY_EXPR,
    deduplicate_by_priority,
    filter_to_window,
)
from marginbook.operators.ordered import over_preceding, add_running_aggregates
from marginbook.operators.skew import Keys, semi_join
from marginbook.runtime.scratch import stage_if_large
from marginbook.schemas import ORDERS
from marginbook.window import ReportWindow


def to_versions(records: DataFrame) -> DataFrame:
    """Align records with the change schema by adding a null `change_id` if the column is missing."""
    if "change_id" in records.columns:
        return records
    return records.selectExpr("CAST(NULL AS bigint) AS change_id", "*")


def get_latest_versions(versions: DataFrame, keys: Keys = "id") -> DataFrame:
    """Return the latest version for each key."""
    return deduplicate_by_priority(
        versions, keys, [F.desc("updated_at"), F.desc_nulls_last("change_id")]
    )


def filter_newer_changes(
    records: DataFrame, changes: DataFrame, versioned: bool = False
) -> DataFrame:
    """Return the latest change for each id, if it is newer than the stored record.

    The `previous` struct holds the replaced record and is null for a new id. Set `versioned` if
    `records` may contain historical versions as well as current ones.
    """
    stored = semi_join(to_versions(records), changes, "id")
    current = (get_latest_versions(stored) if versioned else stored).selectExpr(
        "id", "struct(*) AS previous"
    )
    return (
        get_latest_versions(changes)
        .join(current, "id", "left")
        .filter(
            "previous IS NULL"
            " OR struct(updated_at, change_id) > struct(previous.updated_at, previous.change_id)"
        )
    )


def get_affected_keys(newer_changes: DataFrame) -> DataFrame:
    """Return the old and new `external_id` of each change, as it may move a record to another order."""
    return newer_changes.selectExpr(
        "explode(array_compact(array(external_id, previous.external_id))) AS external_id"
    )


def compare_winners(
    records: DataFrame,
    newer_changes: DataFrame,
    window: ReportWindow | None,
    keys: DataFrame,
    versioned: bool = False,
) -> DataFrame:
    """Return the winner before (`old`) and after (`new`) the changes for each order in `keys`, or null.

    `newer_changes` is the output of `filter_newer_changes`, and `keys` must include all keys from
    `get_affected_keys`. Other orders are not ranked. If `versioned` is set, only the latest version
    of a record within each order is considered.
    """
    affected_records = semi_join(records, keys, "external_id")
    stored = (
        filter_to_window(
            (
                get_latest_versions(affected_records, ["external_id", "id"])
                if versioned
                else affected_records
            ),
            window,
        )
        .join(newer_changes.selectExpr("id", "true AS is_replaced"), "id", "left")
        .selectExpr(*ORDERS.columns, "true AS in_old", "is_replaced IS NULL AS in_new")
    )
    return _select_old_and_new_winners(stored, filter_to_window(newer_changes, window))


def compare_winners_append_only(
    current_winners: DataFrame, new_records: DataFrame
) -> DataFrame:
    """Like `compare_winners`, but for append-only data, where a superseded record can never win again."""
    return _select_old_and_new_winners(
        current_winners.selectExpr(*ORDERS.columns, "true AS in_old", "true AS in_new"),
        new_records,
    )


def _select_old_and_new_winners(stored: DataFrame, new_records: DataFrame) -> DataFrame:
    incoming = new_records.selectExpr(
        *ORDERS.columns, "false AS in_old", "true AS in_new"
    )
    # Derive these columns from the grouping key and priority struct to avoid shuffling them twice.
    derived_columns = {
        "external_id": "external_id",
        "id": "~{side}.priority.reversed_id",
        "updated_at": "{side}.priority.updated_at",
        "delivered_at": "{side}.priority.delivered_at",
    }
    candidate_expr = f"struct({PRIORITY_EXPR} AS priority, {', '.join(name for name in ORDERS.columns if name not in derived_columns)})"
    record_template = ", ".join(
        f"{derived_columns.get(name, '{side}.' + name)} AS {name}"
        for name in ORDERS.columns
    )
    sides = ("old", "new")
    winner_aggregates = [
        F.expr(f"max({candidate_expr}) FILTER (WHERE in_{side}) AS {side}")
        for side in sides
    ]
    record_exprs = [
        f"if({side} IS NULL, NULL, struct({record_template.format(side=side)})) AS {side}"
        for side in sides
    ]
    return (
        stored.union(incoming)
        .groupBy("external_id")
        .agg(*winner_aggregates)
        .selectExpr("external_id", *record_exprs)
    )


def to_signed_deltas(winner_pairs: DataFrame) -> DataFrame:
    """Emit old winners with `sign` -1 and new winners with +1, for updating totals incrementally."""
    stacked = winner_pairs.selectExpr("stack(2, old, -1, new, 1) AS (winner, sign)")
    return stacked.filter("winner IS NOT NULL").select("winner.*", "sign")


def get_winner_changes(
    records: DataFrame, changes: DataFrame, window: ReportWindow | None
) -> DataFrame:
    """Return one row per order whose winner is added, removed, replaced or revised by `changes`."""
    newer_changes = stage_if_large(
        filter_newer_changes(records, changes), "accepted-changes"
    )
    return (
        compare_winners(
            records, newer_changes, window, get_affected_keys(newer_changes)
        )
        .filter("NOT old <=> new")
        .selectExpr(
            "external_id",
            """CASE WHEN old IS NULL THEN 'added'
                    WHEN new IS NULL THEN 'removed'
                    WHEN old.id != new.id THEN 'replaced'
                    ELSE 'revised' END AS change_type""",
            "old.id AS old_id",
            "old.status AS old_status",
            "new.id AS new_id",
            "new.status AS new_status",
        )
    )


def to_status_versions(df: DataFrame) -> DataFrame:
    """Select the columns needed to build a status history from records or changes."""
    return to_versions(df).select("id", "updated_at", "change_id", "status")


def build_status_periods(versions: DataFrame) -> DataFrame:
    """Build each record's SCD Type 2 status history from all of its `to_status_versions` rows.

    A period runs from `valid_from` to `valid_to`, when the status changed to `next_status`.
    `valid_to` and `next_status` are null for the current period.
    """
    deduplicated = deduplicate_by_priority(
        versions, ["id", "updated_at"], [F.desc_nulls_last("change_id")]
    )
    event_expr = "struct(updated_at, status)"
    with_previous = add_running_aggregates(
        stage_if_large(deduplicated, "versions"),
        "id",
        ["updated_at"],
        previous=over_preceding("max", event_expr),
    )
    period_starts = with_previous.filter("NOT status <=> previous.status").select(
        "id", "updated_at", "status"
    )
    periods = add_running_aggregates(
        stage_if_large(period_starts, "period-starts"),
        "id",
        [F.desc("updated_at")],
        next=over_preceding("min", event_expr),
    )
    return periods.selectExpr(
        "id",
        "updated_at AS valid_from",
        "next.updated_at AS valid_to",
        "status",
        "next.status AS next_status",
    )
