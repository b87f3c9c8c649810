"""Backfill point-in-time channel margins for past report days."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.money import total
from marginbook.operators.dedup import (
    MAX_PERIODS,
    explode_periods,
    select_winners_by_period,
)
from marginbook.operators.lines import prune_items_by_min_id
from marginbook.operators.summary import build_seller_summary, join_item_totals
from marginbook.sources.store import TableStore
from marginbook.window import DEFAULT_DAYS, ReportWindow, cutoff_date

DAILY_MARGINS = "channel_margin_by_day"

_FINISHED = "window_days_by_day"


def margins_as_of(
    records: DataFrame,
    items: DataFrame,
    report_days: Sequence[date],
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """Compute order count and margin per report day and channel in a single pass over the tables.

    Each day is deduplicated independently, using records dated from its cutoff through the end of that day.
    """
    periods = [(cutoff_date(day, days), day) for day in report_days]
    items = prune_items_by_min_id(items, records, ReportWindow(min(report_days), days))
    orders = join_item_totals(select_winners_by_period(records, periods), items)
    return (
        explode_periods(
            build_seller_summary(orders, by=["won_periods", "channel"]),
            report_days,
            "as_of",
        )
        .groupBy("as_of", "channel")
        .agg(F.expr("sum(unique_orders) AS unique_orders"), total("margin"))
    )


def backfill_margins(
    store: TableStore,
    records: DataFrame,
    items: DataFrame,
    first_day: date,
    last_day: date,
    days: int = DEFAULT_DAYS,
    *,
    rerun: bool = False,
    days_per_pass: int = MAX_PERIODS,
) -> list[date]:
    """Write `margins_as_of` for a date range, partitioned by `as_of`, and return the days computed.

    Each batch is committed separately and completed days are skipped, so an interrupted backfill
    can resume. With `rerun`, all days in the range are overwritten and other days are unchanged.
    """
    completed_days = {} if rerun else store.snapshot().notes.get(_FINISHED, {})
    all_days = (
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    )
    pending_days = [
        day for day in all_days if completed_days.get(day.isoformat()) != days
    ]
    for batch in batched(pending_days, days_per_pass):
        _write_daily_margins(
            store, margins_as_of(records, items, batch, days), batch, days
        )
    return pending_days


def _write_daily_margins(
    store: TableStore, margins: DataFrame, report_days: Sequence[date], days: int
) -> None:
    completed_days = {day.isoformat(): days for day in report_days}
    with store.update() as update:
        if DAILY_MARGINS in update:
            update.drop_partitions(DAILY_MARGINS, lambda day: day in completed_days)
        update.append(DAILY_MARGINS, margins, partition_by="as_of")
        # A day without lines creates no partition, so completed days are tracked separately.
        update.notes.setdefault(_FINISHED, {}).update(completed_days)
