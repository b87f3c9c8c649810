"""Validate data on ingestion: CSV files against their table schema, and line items against their orders."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marginbook.operators.checks import LINE_CHECKS, explode_failed_checks
from marginbook.operators.lines import get_distinct_orders, join_sellers
from marginbook.operators.skew import lookup_join, semi_join
from marginbook.plans.load import QUARANTINE_TABLE
from marginbook.runtime.scratch import stage_if_large, stage
from marginbook.runtime.session import run_concurrently
from marginbook.schemas import CSV_RECORDS, ORDER_ITEMS, ORDERS, Table
from marginbook.sources.csv_files import from_lines, read_text_lines
from marginbook.sources.csv_tables import parse_file_layouts, validate_records
from marginbook.sources.store import TableStore, Update
from marginbook.streaming.runner import (
    CATCH_UP,
    SinkTable,
    StreamOptions,
    start_foreach_batch_query,
    read_table_stream,
)

ALERTS_TABLE = "line_alerts"

_ID_RANGES = 32


def ingest_csv(
    store: TableStore,
    folder: str,
    table: Table = ORDERS,
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Append the valid records of each new CSV file to `table`, and quarantine the rest.

    Files must be complete when they appear, so move them into `folder`. Duplicate IDs are kept.
    """

    def ingest_batch(update: Update, lines: DataFrame) -> None:
        files = from_lines(lines, folder)
        validated = stage(
            validate_records(files.records, parse_file_layouts(files, table), table),
            table.name,
        )
        outputs = {
            table.name: validated.filter("reason IS NULL").select(
                "file_name", *table.columns
            ),
            QUARANTINE_TABLE: validated.filter("reason IS NOT NULL").drop(
                *table.columns
            ),
        }
        run_concurrently(
            update.spark, lambda name: update.append(name, outputs[name]), outputs
        )

    tables = [
        SinkTable(
            table.name, StructType([CSV_RECORDS.schema["file_name"], *table.schema])
        ),
        SinkTable(
            QUARANTINE_TABLE, StructType([*CSV_RECORDS.schema]).add("reason", "string")
        ),
    ]
    return start_foreach_batch_query(
        store,
        tables,
        read_text_lines(options.reader(store.spark), folder),
        ingest_batch,
        options,
    )


def build_line_alerts(
    items: DataFrame, records: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return one row per line item and failed check, including `unknown_order`, before any deduplication."""
    matched_orders = semi_join(
        records.selectExpr("id AS order_id", "seller_id"), items, "order_id"
    )
    orders = get_distinct_orders(items).join(
        join_sellers(matched_orders, sellers), "order_id", "left"
    )
    # Few orders are invalid, so the line items can usually be joined to them without a shuffle.
    invalid_orders = orders.selectExpr(
        "order_id", "seller", "seller IS NULL AS is_unknown"
    ).filter(f"is_unknown OR {LINE_CHECKS['unknown_seller']}")
    flagged_items = lookup_join(
        items, stage_if_large(invalid_orders, "faulty-orders"), "order_id", "left"
    )
    alerts = explode_failed_checks(
        flagged_items, {**LINE_CHECKS, "unknown_order": "is_unknown"}
    )
    return alerts.select("check_name", *ORDER_ITEMS.columns)


def build_order_id_range_filter(items: DataFrame) -> Column:
    """Build a filter of a few `id` ranges covering all orders in `items`, for Parquet min/max data skipping."""
    min_id, max_id = items.agg(F.min("order_id"), F.max("order_id")).first()
    if min_id is None:
        return F.lit(False)
    range_size = 1 + (max_id - min_id) // _ID_RANGES
    id_ranges = (
        items.groupBy(F.expr(f"order_id DIV {range_size}"))
        .agg(F.min("order_id"), F.max("order_id"))
        .collect()
    )
    return reduce(
        or_, [F.col("id").between(lower, upper) for _, lower, upper in id_ranges]
    )


def stream_line_alerts(
    store: TableStore,
    folder: str,
    records: DataFrame,
    sellers: DataFrame,
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Run `build_line_alerts` on the line items that land in `folder`, and append the results."""

    def append_alerts(update: Update, items: DataFrame) -> None:
        update.append(
            ALERTS_TABLE,
            build_line_alerts(
                items, records.filter(build_order_id_range_filter(items)), sellers
            ),
        )

    schema = StructType(
        [*StructType().add("check_name", "string"), *ORDER_ITEMS.schema]
    )
    item_stream = read_table_stream(store.spark, folder, ORDER_ITEMS, options)
    return start_foreach_batch_query(
        store, [SinkTable(ALERTS_TABLE, schema)], item_stream, append_alerts, options
    )
