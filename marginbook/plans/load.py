"""Load the three input tables from a CSV delivery and persist them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.times import month_start
from marginbook.operators.combine import union_with_labels
from marginbook.operators.dedup import filter_to_window
from marginbook.runtime.scratch import scratch_scope, stage
from marginbook.runtime.session import run_concurrently
from marginbook.schemas import INPUT_TABLES, ORDER_ITEMS, ORDERS, SELLERS
from marginbook.sources.csv_tables import REJECT_REASONS
from marginbook.sources.delivery import Delivery
from marginbook.sources.store import Snapshot, TableStore
from marginbook.window import ReportWindow

QUARANTINE_TABLE = "quarantine"
FILE_VALIDATION_TABLE = "file_verdicts"


def refresh_tables(store: TableStore, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite the given tables in a single commit, partitioning orders by `order_month`."""
    with store.update() as update:

        def write_table(name: str) -> None:
            if name == ORDERS.name:
                orders_with_month = tables[name].withColumn(
                    "order_month", month_start("date")
                )
                update.export(name, orders_with_month, partition_by="order_month")
            else:
                update.export(name, tables[name])

        run_concurrently(store.spark, write_table, tables)


def read_orders(snapshot: Snapshot, window: ReportWindow | None = None) -> DataFrame:
    """Read the stored order records within `window`, pruning the partitions of earlier months."""
    orders = snapshot.read(ORDERS.name)
    if window is not None:
        orders = orders.filter(F.col("order_month") >= window.cutoff.replace(day=1))
    return filter_to_window(orders, window).select(*ORDERS.columns)


def describe_tables(snapshot: Snapshot) -> DataFrame:
    """Return row and distinct key counts for each stored table, with orders broken down by month."""

    def describe_table(name: str, key: str, *group_columns: str) -> DataFrame:
        month_placeholder = (
            [] if group_columns else [F.expr("CAST(NULL AS date) AS order_month")]
        )
        counts = [
            F.expr("count(*) AS row_count"),
            F.count_distinct(key).alias("distinct_keys"),
        ]
        return (
            snapshot.read(name).groupBy(*group_columns).agg(*month_placeholder, *counts)
        )

    table_stats = {
        SELLERS.name: describe_table(SELLERS.name, "id"),
        ORDERS.name: describe_table(ORDERS.name, "external_id", "order_month"),
        ORDER_ITEMS.name: describe_table(ORDER_ITEMS.name, "order_id"),
    }
    return union_with_labels(table_stats, "table_name")


def load_delivery(store: TableStore, delivery: Delivery) -> None:
    """Overwrite the stored tables with a delivery's valid rows, and the quarantine with its rejected rows.

    Raises `DeliveryRejectedError` if a file has no header, leaving the stored tables unchanged.
    """
    delivery.require_headers()
    _write_delivery(store, delivery, delivery.file_verdicts())


def load_if_valid(store: TableStore, delivery: Delivery) -> DataFrame:
    """Load a delivery only if every file passes validation; otherwise store nothing.

    Returns the per-file validation results either way, with the outcome in `load_accepted`.
    """
    file_results = stage(delivery.file_verdicts(), "file-verdicts")
    accepted = file_results.filter("NOT passed").isEmpty()
    if accepted:
        _write_delivery(store, delivery, file_results)
    return file_results.withColumn("load_accepted", F.lit(accepted))


def load_if_complete(store: TableStore, input_dir: str) -> DataFrame:
    """Load a directory of CSV files only if every source is present and valid; otherwise store nothing.

    Returns the per-source validation results either way, with `load_accepted` and the final `stored_rows` count.
    """
    with scratch_scope():
        delivery = Delivery.from_folder(store.spark, input_dir, may_lack_sources=True)
        source_results = delivery.source_verdicts().toArrow()
        accepted = set(source_results["verdict"].to_pylist()) == {"ok"}
        if accepted:
            _write_delivery(store, delivery, delivery.file_verdicts())
    snapshot = store.snapshot()
    row_counts = [
        snapshot.read(name).count() if name in snapshot else 0
        for name in source_results["source_name"].to_pylist()
    ]
    load_results = source_results.append_column(
        "load_accepted", [[accepted] * len(row_counts)]
    )
    return store.spark.createDataFrame(
        load_results.append_column("stored_rows", [row_counts])
    )


def reconcile_load(snapshot: Snapshot) -> DataFrame:
    """Return per-source counts of delivered records, loaded rows and rejected rows by reason.

    The three counts come from separate stored tables, so they can be cross-checked.
    """
    loaded_counts = {
        table.name: snapshot.read(table.name).selectExpr(
            "count(*) AS loaded", f"count(DISTINCT {table.columns[0]}) AS distinct_ids"
        )
        for table in INPUT_TABLES
    }
    delivered_counts = snapshot.read(FILE_VALIDATION_TABLE).select(
        "source_name", "data_records"
    )
    reject_flags = snapshot.read(QUARANTINE_TABLE).selectExpr(
        "source_name",
        *[f"if(reason = '{reason}', 1, 0) AS {reason}" for reason in REJECT_REASONS],
    )
    metric_columns = ("data_records", "loaded", "distinct_ids", *REJECT_REASONS)
    return (
        union_with_labels(loaded_counts, "source_name")
        .unionByName(delivered_counts, allowMissingColumns=True)
        .unionByName(reject_flags, allowMissingColumns=True)
        .groupBy("source_name")
        .agg(
            *[F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_columns]
        )
    )


def _write_delivery(
    store: TableStore, delivery: Delivery, file_results: DataFrame
) -> None:
    tables = {table.name: delivery.sound_rows(table) for table in INPUT_TABLES}
    refresh_tables(
        store,
        {
            **tables,
            QUARANTINE_TABLE: delivery.quarantine(),
            FILE_VALIDATION_TABLE: file_results,
        },
    )
