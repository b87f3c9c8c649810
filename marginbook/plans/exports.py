"""Export standalone tables for downstream teams, each replacing its previous version at a fixed path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.operators.checks import check_violations
from marginbook.operators.combine import union_with_labels
from marginbook.operators.constraints import find_orphan_rows
from marginbook.operators.dedup import select_winners
from marginbook.operators.lines import (
    build_export_lines,
    prune_items_by_min_id,
    join_sellers,
    order_lines,
    sort_lines,
)
from marginbook.runtime.scratch import stage_if_large, scratch_scope
from marginbook.runtime.session import run_concurrently
from marginbook.schemas import ORDERS
from marginbook.sources.csv_files import read_csv_files
from marginbook.sources.store import Snapshot, TableStore
from marginbook.window import ReportWindow

# Maps each relation name to its foreign key column.
FOREIGN_KEYS = {"order_seller": "seller_id", "item_order": "order_id"}


def export_order_lines(
    store: TableStore,
    records: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    window: ReportWindow,
) -> DataFrame:
    """Publish `order_lines`, newest order first, and return the stored table."""
    with scratch_scope():
        # A range sort scans its input twice, so stage it to avoid recomputing the join.
        lines = stage_if_large(
            order_lines(records, items, sellers, window), "order-lines"
        )
        return store.publish("order_lines", sort_lines(lines))


def export_violations(
    store: TableStore,
    records: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    window: ReportWindow,
) -> DataFrame:
    """Publish the `check_violations` table, even if empty, and return the stored table."""
    with scratch_scope():
        orders = stage_if_large(
            join_sellers(select_winners(records, window), sellers), "winners"
        )
        lines = build_export_lines(orders, prune_items_by_min_id(items, orders, window))
        violations = check_violations(lines, orders.withColumnRenamed("id", "order_id"))
        return store.publish("check_violations", violations)


def export_orders_csv(store: TableStore, records: DataFrame) -> str:
    """Publish order records as loader-compatible CSV files and return the output directory."""
    store.publish(ORDERS.name, records.select(*ORDERS.columns), file_format="csv")
    return store.fixed_path(ORDERS.name)


def read_exported_csv_records(snapshot: Snapshot) -> DataFrame:
    """Read the `id` and raw `record_text` of every record written by `export_orders_csv`."""
    (export_dir,) = snapshot.folders(ORDERS.name)
    records = read_csv_files(snapshot.spark, export_dir).records.filter("record_no > 1")
    return records.selectExpr(
        "bigint(substring_index(record_text, ',', 1)) AS id", "record_text"
    )


def export_orphans(
    store: TableStore, records: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Publish the rows that violate each of the `FOREIGN_KEYS` and return their counts per missing ID.

    Orphans are only reported. They remain in their source tables and do not fail the run.
    """
    tables = {"order_seller": (records, sellers), "item_order": (items, records)}
    with store.update() as update:
        run_concurrently(
            store.spark,
            lambda name: update.export(
                name, find_orphan_rows(*tables[name], on=FOREIGN_KEYS[name])
            ),
            FOREIGN_KEYS,
        )
    missing_ids = {
        name: update.read(name).select(key).toDF("missing_id")
        for name, key in FOREIGN_KEYS.items()
    }
    return (
        union_with_labels(missing_ids, "relation_name")
        .groupBy("relation_name", "missing_id")
        .agg(F.expr("count(*) AS child_rows"))
    )
