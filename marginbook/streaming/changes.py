"""Tables maintained from the change feed, which delivers late, duplicate and out-of-order changes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginbook.functions.times import hour_start
from marginbook.operators.changes import to_signed_deltas
from marginbook.operators.dedup import select_winners
from marginbook.operators.funnel import align_stages, count_by_status
from marginbook.operators.skew import lookup_join, semi_join
from marginbook.plans.stored_records import apply_changes, initialize_records
from marginbook.runtime.scratch import stage
from marginbook.schemas import OPEN_STAGES, ORDER_CHANGES
from marginbook.sources.store import Snapshot, TableStore, Update
from marginbook.streaming.runner import (
    CATCH_UP,
    SinkTable,
    StreamOptions,
    start_foreach_batch_query,
    read_table_stream,
)
from marginbook.window import ReportWindow

HOURLY_CHANGES_TABLE = "hourly_changes"
STALLED_ORDERS_TABLE = "stalled_orders"
STATUS_COUNTS_TABLE = "status_counts"

_COUNTED_CHANGES_TABLE = "counted_changes"
# Open records that are not stalled yet. Bounded by the number of records changed within the stall threshold.
_WAITING_ORDERS_TABLE = "waiting_orders"


def count_hourly_changes(
    store: TableStore, folder: str, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Maintain distinct change counts per hour, channel and status, updating past hours for late data."""
    group_keys = ["hour_start", "channel", "status"]
    change_feed = read_table_stream(store.spark, folder, ORDER_CHANGES, options)
    events = change_feed.withColumn("hour_start", hour_start("updated_at")).select(
        "change_id", *group_keys
    )

    def update_hourly_counts(update: Update, batch_df: DataFrame) -> None:
        # Duplicates are removed map-side before the shuffle, so a heavily repeated change cannot cause skew.
        deduped = stage(batch_df.distinct(), "delivered-changes")
        new_changes = stage(
            deduped.join(
                update.read_near(_COUNTED_CHANGES_TABLE, deduped),
                "change_id",
                "left_anti",
            ),
            "new-changes",
        )
        update.append(_COUNTED_CHANGES_TABLE, new_changes.select("change_id"))
        stored_counts = semi_join(
            update.read_near(HOURLY_CHANGES_TABLE, new_changes), new_changes, group_keys
        )
        counts = (
            stored_counts.union(new_changes.selectExpr(*group_keys, "1L"))
            .groupBy(*group_keys)
            .agg(F.expr("sum(changes) AS changes"))
        )
        update.upsert(HOURLY_CHANGES_TABLE, counts, group_keys)

    tables = [
        SinkTable(
            HOURLY_CHANGES_TABLE,
            events.selectExpr(*group_keys, "1L AS changes").schema,
            "hour_start",
        ),
        SinkTable(
            _COUNTED_CHANGES_TABLE, events.select("change_id").schema, "change_id"
        ),
    ]
    return start_foreach_batch_query(
        store, tables, events, update_hourly_counts, options
    )


def track_status_counts(
    store: TableStore,
    folder: str,
    records: DataFrame,
    window: ReportWindow,
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Maintain deduplicated order counts per channel and status. Read them with `read_channel_funnels`.

    `records` and `window` initialize the state and are only used on the first run.
    """
    if STATUS_COUNTS_TABLE not in store.snapshot():
        with store.update() as update:
            initialize_records(update, records, window)
            update.replace(
                STATUS_COUNTS_TABLE,
                count_by_status(select_winners(records, window), by=["channel"]),
            )
    changes = read_table_stream(store.spark, folder, ORDER_CHANGES, options)
    return start_foreach_batch_query(store, [], changes, _adjust_status_counts, options)


def read_channel_funnels(snapshot: Snapshot) -> DataFrame:
    """Return the stored status counts as one funnel per channel."""
    return align_stages(snapshot.read(STATUS_COUNTS_TABLE), by=["channel"])


def _adjust_status_counts(update: Update, changes: DataFrame) -> None:
    deltas = to_signed_deltas(apply_changes(update, changes))
    counts = (
        update.read(STATUS_COUNTS_TABLE)
        .union(deltas.select("channel", "status", "sign"))
        .groupBy("channel", "status")
        .agg(F.expr("sum(order_count) AS order_count"))
    )
    update.replace(STATUS_COUNTS_TABLE, counts.filter("order_count > 0"))


def track_stalled_orders(
    store: TableStore,
    folder: str,
    stall_threshold: timedelta = timedelta(hours=72),
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Maintain a table of open records whose last change is older than `stall_threshold`.

    Age is measured against the latest event time in the feed rather than the wall clock, so that
    replaying the feed gives the same result.
    """
    latest_records = (
        read_table_stream(store.spark, folder, ORDER_CHANGES, options)
        .groupBy("id")
        .agg(F.expr("max(struct(updated_at, change_id, external_id, status)) AS state"))
        .select("id", "state.external_id", "state.status", "state.updated_at")
    )

    def update_stalled_orders(update: Update, changed_records: DataFrame) -> None:
        changed_records = stage(changed_records, "changed-records")
        max_event_time_expr = F.greatest(
            F.max("updated_at"), F.lit(update.notes.get("clock")).cast("timestamp_ntz")
        )
        max_event_time = update.notes["clock"] = changed_records.agg(
            max_event_time_expr.cast("string")
        ).first()[0]
        is_stalled = (
            F.lit(max_event_time).cast("timestamp_ntz") - F.col("updated_at")
            > stall_threshold
        )
        # A record stalls when event time advances past its threshold, or when it arrives already past it.
        unchanged_records = lookup_join(
            update.read(_WAITING_ORDERS_TABLE), changed_records, "id", "left_anti"
        )
        candidates = unchanged_records.unionByName(
            changed_records.filter(F.col("status").isin(*OPEN_STAGES))
        )
        update.upsert(
            STALLED_ORDERS_TABLE,
            candidates.filter(is_stalled),
            ["id"],
            remove=changed_records,
        )
        update.replace(_WAITING_ORDERS_TABLE, candidates.filter(~is_stalled))

    tables = [
        SinkTable(STALLED_ORDERS_TABLE, latest_records.schema, "id"),
        SinkTable(_WAITING_ORDERS_TABLE, latest_records.schema),
    ]
    return start_foreach_batch_query(
        store, tables, latest_records, update_stalled_orders, options
    )
