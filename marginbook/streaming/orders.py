"""Tables maintained incrementally from a stream of order records."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginbook.functions.times import start_of_day
from marginbook.operators.changes import compare_winners_append_only, to_signed_deltas
from marginbook.operators.dedup import BEST_RECORD_EXPR, filter_to_window
from marginbook.operators.skew import semi_join
from marginbook.operators.summary import (
    SUMMARY_SCHEMA,
    WINNER_COLUMNS,
    apply_summary_deltas,
    aggregate_record_totals,
)
from marginbook.runtime.scratch import stage
from marginbook.runtime.session import run_concurrently
from marginbook.schemas import ORDER_ITEMS, ORDERS
from marginbook.sources.store import Snapshot, TableStore, Update
from marginbook.streaming.runner import (
    CATCH_UP,
    SinkTable,
    StreamOptions,
    start_foreach_batch_query,
    read_table_stream,
)
from marginbook.window import ReportWindow

BEST_ORDERS_TABLE = "best_orders"
BURSTS_TABLE = "resend_bursts"
SUMMARY_TABLE = "summary"

_SELLERS_TABLE = "sellers"
_TOTALS_TABLE = "record_totals"
# All past and current winners. Only a higher-ranked record supersedes one, so an order's top-ranked row is current.
_WINNERS_TABLE = "winners"
# Changelog of winners: `sign` is +1 when a record wins deduplication, and -1 when it is superseded.
_WINNERS_BY_ID_TABLE = "winners_by_id"
# Bursts of any size, since a late-arriving record can turn a single-record span into a burst.
_SPANS_TABLE = "update_spans"


def track_best_orders(
    store: TableStore,
    folder: str,
    window: ReportWindow,
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Maintain the current winning record for each order, along with its `records_seen` count."""
    records = filter_to_window(
        read_table_stream(store.spark, folder, ORDERS, options), window
    )
    winners = (
        records.groupBy("external_id")
        .agg(
            F.expr(f"{BEST_RECORD_EXPR} AS winner"), F.expr("count(*) AS records_seen")
        )
        .select("winner.*", "records_seen")
    )

    def upsert_batch(update: Update, batch_df: DataFrame) -> None:
        update.upsert(BEST_ORDERS_TABLE, batch_df, ["external_id"])

    return start_foreach_batch_query(
        store,
        [SinkTable(BEST_ORDERS_TABLE, winners.schema, "external_id")],
        winners,
        upsert_batch,
        options,
    )


def track_seller_summary(
    store: TableStore,
    records_folder: str,
    items_folder: str,
    sellers: DataFrame,
    window: ReportWindow,
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Maintain the channel and seller summary as records and line items arrive in any order.

    A stream-stream join cannot retract the line items of a superseded winner. Instead, both streams
    are unioned into one query, and each micro-batch updates the stored summary for the affected orders.
    """
    if _SELLERS_TABLE not in store.snapshot():
        # Snapshot the sellers: amounts must be retracted under the same name they were added under.
        with store.update() as update:
            update.replace(_SELLERS_TABLE, sellers)
    records = filter_to_window(
        read_table_stream(store.spark, records_folder, ORDERS, options), window
    )
    items = read_table_stream(store.spark, items_folder, ORDER_ITEMS, options)
    tables = [
        SinkTable(SUMMARY_TABLE, SUMMARY_SCHEMA),
        SinkTable(_WINNERS_TABLE, ORDERS.schema, "external_id"),
        SinkTable(
            _WINNERS_BY_ID_TABLE,
            records.selectExpr(*WINNER_COLUMNS, "1 AS sign").schema,
            "id",
        ),
        SinkTable(_TOTALS_TABLE, aggregate_record_totals(items).schema, "id"),
    ]
    combined_stream = records.unionByName(items, allowMissingColumns=True)

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        _adjust_summary(store.snapshot(), update, batch_df)

    return start_foreach_batch_query(
        store, tables, combined_stream, process_batch, options
    )


def _adjust_summary(
    prev_snapshot: Snapshot, update: Update, batch_df: DataFrame
) -> None:
    records = stage(
        batch_df.filter("id IS NOT NULL").select(*ORDERS.columns), "new-records"
    )
    added_totals = update.append(
        _TOTALS_TABLE, aggregate_record_totals(batch_df.filter("order_id IS NOT NULL"))
    )
    prev_winners = semi_join(
        prev_snapshot.read_near(_WINNERS_TABLE, records), records, "external_id"
    )
    deltas = stage(
        to_signed_deltas(
            compare_winners_append_only(prev_winners, records).filter("NOT old <=> new")
        ),
        "winner-moves",
    )
    prev_deltas = semi_join(
        prev_snapshot.read_near(_WINNERS_BY_ID_TABLE, added_totals), added_totals, "id"
    )
    affected_winners = stage(
        _get_affected_winners(prev_deltas, deltas), "touched-winners"
    )

    prev_totals = prev_snapshot.read_near(
        _TOTALS_TABLE, to_signed_deltas(affected_winners)
    )
    summary = apply_summary_deltas(
        update.read(SUMMARY_TABLE),
        affected_winners,
        prev_totals,
        added_totals,
        update.read(_SELLERS_TABLE),
    )
    writes = [
        lambda: update.replace(SUMMARY_TABLE, summary),
        lambda: update.append(_WINNERS_TABLE, deltas.filter("sign > 0").drop("sign")),
        lambda: update.append(
            _WINNERS_BY_ID_TABLE, deltas.select(*WINNER_COLUMNS, "sign")
        ),
    ]
    run_concurrently(update.spark, lambda write: write(), writes)


def _get_affected_winners(prev_deltas: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return each affected record in `old` if it was a winner before `deltas`, and in `new` if it is one after."""
    winner_struct = f"struct({', '.join(WINNER_COLUMNS)})"
    return (
        prev_deltas.selectExpr(*WINNER_COLUMNS, "sign AS earlier_sign", "0 AS sign")
        .union(deltas.selectExpr(*WINNER_COLUMNS, "0", "sign"))
        .groupBy(*WINNER_COLUMNS)
        .agg(
            F.expr("sum(earlier_sign) > 0 OR min(sign) < 0 AS had_won"),
            F.expr("sum(sign) AS step"),
        )
        .selectExpr(
            f"if(had_won, {winner_struct}, NULL) AS old",
            f"if(int(had_won) + step > 0, {winner_struct}, NULL) AS new",
        )
    )


def build_update_spans(records: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate records per order and tumbling window of length `gap`; a window's records share a burst.

    The result has at most one row per order and window, however often the order is resent.
    """
    slot = F.call_function(
        "div", F.col("updated_at") - start_of_day(date.min), F.lit(gap)
    )
    return (
        records.groupBy("external_id", slot.alias("slot"))
        .agg(
            F.expr("min(updated_at) AS burst_start"),
            F.expr("max(updated_at) AS burst_end"),
            F.expr("count(*) AS record_count"),
        )
        .drop("slot")
    )


def merge_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize each order's spans by merging those that overlap or are at most `gap` apart."""
    order_window = Window.partitionBy("external_id").orderBy("burst_start")
    max_prev_end = F.max("burst_end").over(
        order_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("starts_burst", F.col("burst_start") - max_prev_end > gap)
        .withColumn("burst", F.count_if("starts_burst").over(order_window))
        .groupBy("external_id", "burst")
        .agg(
            F.expr("min(burst_start) AS burst_start"),
            F.expr("max(burst_end) AS burst_end"),
            F.expr("sum(record_count) AS record_count"),
        )
        .drop("burst")
    )


def track_resend_bursts(
    store: TableStore,
    folder: str,
    gap: timedelta = timedelta(minutes=30),
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Maintain a table of resend bursts: multiple records for one order, each within `gap` of the previous one."""

    def merge_batch(update: Update, records: DataFrame) -> None:
        stored_spans = semi_join(
            update.read_near(_SPANS_TABLE, records), records, "external_id"
        )
        merged_spans = merge_spans(
            stored_spans.union(build_update_spans(records, gap)), gap
        )
        upserted_spans = update.upsert(_SPANS_TABLE, merged_spans, ["external_id"])
        update.upsert(
            BURSTS_TABLE, upserted_spans.filter("record_count > 1"), ["external_id"]
        )

    record_stream = read_table_stream(store.spark, folder, ORDERS, options)
    tables = [
        SinkTable(name, build_update_spans(record_stream, gap).schema, "external_id")
        for name in (_SPANS_TABLE, BURSTS_TABLE)
    ]
    return start_foreach_batch_query(store, tables, record_stream, merge_batch, options)
