"""Maintain a rolling-window export of order lines incrementally."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.money import total
from marginbook.functions.times import start_of_day, week_start
from marginbook.operators.combine import union_with_labels
from marginbook.operators.dedup import filter_to_window, select_winners
from marginbook.operators.lines import get_winner_lines
from marginbook.operators.skew import semi_join
from marginbook.runtime.scratch import stage_if_large, scratch_scope
from marginbook.sources.store import Snapshot, TableStore
from marginbook.window import ReportWindow

_LINES_TABLE = "order_lines"


def write_lines(
    store: TableStore, records: DataFrame, items: DataFrame, window: ReportWindow
) -> None:
    """Write the lines of the deduplicated orders in `window`, partitioned by week."""
    with store.update() as update:
        lines = _add_order_week(get_winner_lines(records, items, window))
        update.replace(_LINES_TABLE, lines, partition_by="order_week")
        update.notes["window"] = window.to_json()


def read_lines(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(_LINES_TABLE).drop("order_week")


def roll_forward(
    store: TableStore, records: DataFrame, items: DataFrame, window: ReportWindow
) -> None:
    """Advance the stored lines to a later window over the same records and items.

    Fully expired weekly partitions are dropped without being read, and only the new cutoff's week is
    rewritten. If an order's winning record expires, its highest-ranked remaining record is promoted.
    """
    old_window = ReportWindow.from_json(store.snapshot().notes["window"])
    if window.cutoff < old_window.cutoff:
        raise ValueError(
            f"cannot roll back from {old_window.cutoff} to {window.cutoff}"
        )
    if window.cutoff == old_window.cutoff:
        return
    cutoff_week = window.cutoff - timedelta(days=window.cutoff.weekday())
    with scratch_scope(), store.update() as update:
        expiring_keys = stage_if_large(
            _get_expiring_winner_keys(records, old_window, window), "expiring-winners"
        )
        candidates = stage_if_large(
            semi_join(filter_to_window(records, window), expiring_keys, "external_id"),
            "heirs",
        )
        promoted_lines = get_winner_lines(candidates, items, window)
        retained_lines = filter_to_window(
            update.read(_LINES_TABLE).filter(F.col("order_week") == cutoff_week), window
        )
        update.drop_partitions(
            _LINES_TABLE, lambda week: date.fromisoformat(week) <= cutoff_week
        )
        update.append(
            _LINES_TABLE,
            _add_order_week(
                retained_lines.drop("order_week").unionByName(promoted_lines)
            ),
        )
        update.notes["window"] = window.to_json()


def count_line_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Count the lines removed and added per channel between two snapshots."""
    lines = union_with_labels(
        {"before": read_lines(before), "after": read_lines(after)}, "side"
    )
    orders = lines.groupBy("channel", "order_id").agg(
        F.expr("count_if(side = 'before') AS items_before"),
        F.expr("count_if(side = 'after') AS items_after"),
        total("if(side = 'after', margin, NULL)", "margin_after"),
    )
    return orders.groupBy("channel").agg(
        F.expr("sum(items_before) AS items_before"),
        F.expr("sum(if(items_after = 0, items_before, 0)) AS items_removed"),
        F.expr("sum(if(items_before = 0, items_after, 0)) AS items_added"),
        F.expr("sum(items_after) AS items_after"),
        total("margin_after"),
    )


def _get_expiring_winner_keys(
    records: DataFrame, old_window: ReportWindow, new_window: ReportWindow
) -> DataFrame:
    is_expired = F.col("date") < start_of_day(new_window.cutoff)
    return select_winners(records, old_window).filter(is_expired).select("external_id")


def _add_order_week(lines: DataFrame) -> DataFrame:
    return lines.withColumn("order_week", week_start("date"))
