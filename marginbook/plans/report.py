"""Build the margin report and publish its six tables in a single commit."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.money import TOTAL_TYPE, total
from marginbook.operators.checks import (
    check_summary,
    check_violations,
    failure_count_aggregates,
)
from marginbook.operators.combine import union_with_labels
from marginbook.operators.funnel import status_funnel
from marginbook.operators.lines import order_lines, sort_lines
from marginbook.operators.summary import (
    channel_margin,
    aggregate_lines_by_order,
    build_seller_summary,
    sort_summary,
)
from marginbook.plans.load import QUARANTINE_TABLE, read_orders
from marginbook.runtime.filesystem import literal
from marginbook.runtime.scratch import scratch_scope, stage
from marginbook.runtime.session import run_concurrently
from marginbook.schemas import ORDER_ITEMS, ORDERS, SELLERS
from marginbook.sources.delivery import Delivery
from marginbook.sources.store import Snapshot, TableStore, Update
from marginbook.window import DEFAULT_DAYS, ReportWindow, today

REPORT_TABLES = (
    "order_lines",
    "summary",
    "channel_margin",
    "funnel",
    "check_summary",
    "check_violations",
)

log = logging.getLogger(__name__)


def _log_progress(table: str) -> None:
    log.info("wrote %s", table)


def run_full_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: date | None = None,
    days: int = DEFAULT_DAYS,
    *,
    strict: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish a report from a directory of CSV files and return its metrics (see `get_report_metrics`).

    Rejected records are published alongside the report as `quarantine`. With `strict`, any validation
    failure raises `DeliveryRejectedError` instead, leaving the previous report unchanged. An empty
    file does so regardless of `strict`. `as_of` defaults to today.
    """
    window = ReportWindow(as_of or today(), days)
    store = TableStore(spark, output_dir)
    with scratch_scope(), store.update() as update:
        delivery = Delivery.from_folder(spark, input_dir)
        if strict:
            delivery.require_flawless()
        tables = [
            delivery.sound_rows(table) for table in (ORDERS, ORDER_ITEMS, SELLERS)
        ]
        _run_steps_concurrently(
            spark,
            delivery.require_headers,
            lambda: update.export(
                QUARANTINE_TABLE, delivery.quarantine(), file_format=file_format
            ),
            lambda: _write_report(
                update, order_lines(*tables, window), window, file_format, _log_progress
            ),
        )
    return get_report_metrics(store.snapshot())


def publish_report_from_tables(
    input_snapshot: Snapshot,
    store: TableStore,
    window: ReportWindow,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish a report from previously loaded tables and return its metrics (see `get_report_metrics`)."""
    items = input_snapshot.read(ORDER_ITEMS.name)
    sellers = input_snapshot.read(SELLERS.name)
    publish_report(
        store,
        read_orders(input_snapshot, window),
        items,
        sellers,
        window,
        file_format=file_format,
    )
    return get_report_metrics(store.snapshot())


def publish_report(
    store: TableStore,
    records: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    window: ReportWindow,
    *,
    file_format: str = "parquet",
    on_written: Callable[[str], None] = _log_progress,
) -> None:
    """Replace the report in `store` with one built from the given tables.

    `on_written` is called with each table's name once it is written. If the run is interrupted,
    readers still see the complete previous report, and rerunning is enough to recover.
    """
    with scratch_scope(), store.update() as update:
        lines = order_lines(records, items, sellers, window)
        _write_report(update, lines, window, file_format, on_written)


def get_report_metrics(snapshot: Snapshot) -> DataFrame:
    """Return the `row_count` of each report table, and its total `margin` if it has that column."""
    return _compute_metrics(snapshot.read)


def get_report_metrics_from_paths(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the same metrics as `get_report_metrics`, reading the table paths directly as plain Parquet."""
    return _compute_metrics(
        lambda name: spark.read.parquet(literal(f"{output_dir}/{name}"))
    )


def _compute_metrics(read_table: Callable[[str], DataFrame]) -> DataFrame:
    def compute_table_metrics(table: DataFrame) -> DataFrame:
        null_margin = F.expr(f"CAST(NULL AS {TOTAL_TYPE}) AS margin")
        margin = total("margin") if "margin" in table.columns else null_margin
        return table.agg(F.expr("count(*) AS row_count"), margin)

    return union_with_labels(
        {name: compute_table_metrics(read_table(name)) for name in REPORT_TABLES},
        "table_name",
    )


def _write_report(
    update: Update,
    lines: DataFrame,
    window: ReportWindow,
    file_format: str,
    on_written: Callable[[str], None],
) -> None:
    def write_table(name: str, table: DataFrame) -> None:
        update.export(name, table, file_format=file_format)
        on_written(name)

    def write_checks(orders: DataFrame) -> None:
        write_table("check_summary", check_summary(orders))
        if orders.isEmpty():
            log.warning(
                "no order lines are dated from %s on; the report is empty",
                window.cutoff,
            )
        for check in update.read("check_summary").filter("NOT passed").collect():
            log.warning(
                "check %s failed on %d lines", check.check_name, check.violations
            )

    def write_derived_tables() -> None:
        orders = stage(
            aggregate_lines_by_order(staged_lines, *failure_count_aggregates()),
            "reported-orders",
        )
        _run_steps_concurrently(
            update.spark,
            lambda: write_table(
                "check_violations", check_violations(staged_lines, orders)
            ),
            lambda: write_table("funnel", status_funnel(orders)),
            lambda: write_table("summary", sort_summary(build_seller_summary(orders))),
            lambda: write_table("channel_margin", channel_margin(orders)),
            lambda: write_checks(orders),
        )

    # Deduplicate and join the inputs once. Only the export needs sorted lines, so the sort blocks no other table.
    staged_lines = stage(lines, "order-lines")
    _run_steps_concurrently(
        update.spark,
        lambda: write_table("order_lines", sort_lines(staged_lines)),
        write_derived_tables,
    )
    update.notes["window"] = window.to_json()


def _run_steps_concurrently(spark: SparkSession, *steps: Callable[[], None]) -> None:
    run_concurrently(spark, lambda step: step(), steps)
