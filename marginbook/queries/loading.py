"""Jobs that validate a CSV delivery stored as raw record tables and check the loaded tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.analytics import quality
from marginbook.operators.combine import union_with_labels
from marginbook.operators.constraints import (
    find_primary_key_violations,
    count_missing_values,
)
from marginbook.plans.exports import (
    export_orders_csv,
    export_orphans,
    read_exported_csv_records,
)
from marginbook.plans.load import QUARANTINE_TABLE, load_if_valid
from marginbook.queries import sql_parts as sql
from marginbook.queries.defaults import get_output_store
from marginbook.runtime.scratch import scratch_scope
from marginbook.schemas import INPUT_TABLES, ORDER_ITEMS, ORDERS, SELLERS, Table
from marginbook.sources.csv_files import from_record_table
from marginbook.sources.csv_tables import scan_csv, cast_to_schema
from marginbook.sources.dataset import Dataset
from marginbook.sources.delivery import Delivery


def _read_delivery(dataset: Dataset) -> Delivery:
    return Delivery(
        dataset.spark, lambda table: from_record_table(dataset.csv_records(table))
    )


def _fields(dataset: Dataset, table: Table) -> DataFrame:
    return scan_csv(from_record_table(dataset.csv_records(table)), table)


def typed_item_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw line items to their schema and flag the rows that cannot be loaded."""
    return cast_to_schema(_fields(Dataset(spark, data_dir), ORDER_ITEMS), ORDER_ITEMS)


TYPED_ITEM_LOAD_SQL = f"""
WITH {sql.build_csv_source_ctes(ORDER_ITEMS)}
SELECT file_name, order_id, sku, qty, revenue, cost, fault IS NOT NULL AS rejected,
    concat_ws(',', {", ".join(f"if({c} IS NULL, '{c}', NULL)" for c in ORDER_ITEMS.columns)})
        AS bad_columns
FROM order_items_typed WHERE shape_fault IS NULL
"""


def load_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine each rejected record with its source location, rejection reason and raw text."""
    store = get_output_store(spark, output_dir)
    with scratch_scope():
        return store.publish(
            QUARANTINE_TABLE, _read_delivery(Dataset(spark, data_dir)).quarantine()
        )


LOAD_QUARANTINE_SQL = f"WITH {sql.DELIVERY_CTES} SELECT * EXCLUDE (key) FROM judged WHERE reason IS NOT NULL"


def strict_load_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every file and load the delivery only if all files pass."""
    return load_if_valid(
        get_output_store(spark, output_dir), _read_delivery(Dataset(spark, data_dir))
    )


STRICT_LOAD_GATE_SQL = f"""
WITH {sql.DELIVERY_CTES},
verdicts AS (
    SELECT source_name, file_name, header_ok, count(record_no) AS data_records,
        count(reason) AS rejected, arg_min(reason, record_no) AS first_reason,
        header_ok AND count(reason) = 0 AS passed
    FROM files LEFT JOIN judged USING (source_name, file_name)
    GROUP BY source_name, file_name, header_ok)
SELECT *, bool_and(passed) OVER () AS load_accepted FROM verdicts
"""


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate seller and order ids in the delivery, comparing them numerically."""
    dataset = Dataset(spark, data_dir)
    file_count = F.expr("count(DISTINCT file_name) AS file_count")
    violations = {
        table.name: find_primary_key_violations(
            cast_to_schema(_fields(dataset, table), table),
            table.primary_key,
            file_count,
        )
        for table in (SELLERS, ORDERS)
    }
    return union_with_labels(violations, "source_name")


PRIMARY_KEY_VIOLATIONS_SQL = f"""
WITH {sql.build_csv_source_ctes(SELLERS)}, {sql.build_csv_source_ctes(ORDERS)}
SELECT source_name, id, count(*) AS record_count, count(DISTINCT file_name) AS file_count
FROM (SELECT 'sellers' AS source_name, id, file_name, shape_fault FROM sellers_typed
      UNION ALL SELECT 'orders', id, file_name, shape_fault FROM orders_typed)
WHERE shape_fault IS NULL AND id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def required_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each required column of the delivery."""
    dataset = Dataset(spark, data_dir)
    missing_counts = {
        t.name: count_missing_values(_fields(dataset, t), t.required)
        for t in INPUT_TABLES
    }
    return union_with_labels(missing_counts, "source_name")


REQUIRED_FIELD_VIOLATIONS_SQL = f"WITH {sql.DELIVERY_CTES} " + " UNION ALL ".join(
    f"""SELECT '{table.name}' AS source_name, '{column}' AS column_name, count(*) AS checked,
        count(*) FILTER ({column}_text IS NULL) AS missing
    FROM {table.name}_fields WHERE shape_fault IS NULL"""
    for table in INPUT_TABLES
    for column in table.required
)


def foreign_key_orphans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and count orphan rows: orders with an unknown seller and lines with an unknown order."""
    dataset = Dataset(spark, data_dir)
    return export_orphans(
        get_output_store(spark, output_dir),
        dataset.records,
        dataset.items,
        dataset.sellers,
    )


FOREIGN_KEY_ORPHANS_SQL = """
SELECT 'order_seller' AS relation_name, seller_id AS missing_id, count(*) AS child_rows
FROM order_records r ANTI JOIN sellers s ON s.id = r.seller_id
WHERE seller_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'item_order', order_id, count(*)
FROM order_items ANTI JOIN order_records ON id = order_id GROUP BY ALL
"""


def orders_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the order records to CSV and return the raw text of each exported record."""
    store = get_output_store(spark, output_dir)
    export_orders_csv(store, Dataset(spark, data_dir).records)
    return read_exported_csv_records(store.snapshot())


ORDERS_CSV_EXPORT_SQL = r"""
SELECT id, array_to_string([
    if(regexp_matches(f, '[,"\r\n]'), '"' || replace(f, '"', '""') || '"', coalesce(f, ''))
    FOR f IN [id::VARCHAR, external_id, strftime(date, '%Y-%m-%dT%H:%M:%S'), channel,
              seller_id::VARCHAR, status, strftime(updated_at, '%Y-%m-%dT%H:%M:%S'),
              strftime(delivered_at, '%Y-%m-%dT%H:%M:%S')]], ',') AS record_text
FROM order_records
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each record and line item column: null count, distinct count and top value frequency."""
    dataset = Dataset(spark, data_dir)
    return quality.column_profile(
        {"order_records": dataset.records, "order_items": dataset.items}
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
        (SELECT coalesce(max(n), 0) FROM (SELECT count({column}) AS n FROM {name} GROUP BY {column}))
            AS top_count
    FROM {name}"""
    for name, table in (("order_records", ORDERS), ("order_items", ORDER_ITEMS))
    for column in table.columns
)
