"""Helpers for building small test tables from Python values."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from marginbook.schemas import (
    CSV_RECORDS,
    ORDER_CHANGES,
    ORDER_ITEMS,
    ORDERS,
    SELLERS,
    Table,
)
from marginbook.sources.store import TableStore

Row = dict[str, object]

DATASET_TABLES = {
    "sellers": SELLERS,
    "order_records": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_updates": ORDER_CHANGES,
    "item_additions": ORDER_ITEMS,
    "seller_csv": CSV_RECORDS,
    "order_csv": CSV_RECORDS,
    "item_csv": CSV_RECORDS,
}


def to_datetime(value: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def record(
    record_id: int, key: str, date: str | datetime = "2025-05-01", **columns: object
) -> Row:
    """Build an order record, or a change record if `columns` includes `change_id`."""
    row = {
        "channel": "web",
        "seller_id": 1,
        "status": "paid",
        "updated_at": date,
        **columns,
    }
    timestamps = {
        name: to_datetime(row.get(name)) for name in ("updated_at", "delivered_at")
    }
    return {
        **row,
        **timestamps,
        "id": record_id,
        "external_id": key,
        "date": to_datetime(date),
    }


def item(
    order_id: int,
    sku: str = "A-1",
    qty: int = 1,
    revenue: object = 10,
    cost: object = 6,
) -> Row:
    amounts = {"revenue": Decimal(str(revenue)), "cost": Decimal(str(cost))}
    return {"order_id": order_id, "sku": sku, "qty": qty, **amounts}


def make_multi_bucket_records() -> list[Row]:
    """Build 40 orders whose IDs and keys span many buckets. They are also valid change records."""
    return [record(10_000 * n, f"k{n}", change_id=10_000 * n) for n in range(40)]


@contextmanager
def spoil_other_buckets(store: TableStore, **values: set) -> Iterator[None]:
    """Temporarily corrupt every bucket file that contains none of the given column `values`."""
    backups = {}
    for path in Path(store.root).glob("_versions/*/*/bucket=*/*.parquet"):
        columns = pq.ParquetFile(path).read().to_pydict()
        if all(
            target_values.isdisjoint(columns.get(name, []))
            for name, target_values in values.items()
        ):
            backups[path] = path.read_bytes()
            path.write_text("corrupted for the test: reading this file would fail")
    assert len(backups) > 5
    yield
    for path, content in backups.items():
        path.write_bytes(content)


def count_written_rows(store: TableStore) -> int:
    """Count the rows written to the store's buckets across all versions."""
    files = Path(store.root).glob("_versions/*/*/bucket=*/*.parquet")
    return sum(pq.read_metadata(path).num_rows for path in files)


def make_csv_records(
    file_name: str, texts: Sequence[str], first_no: int = 1, step: int = 1
) -> list[Row]:
    """Build the `CSV_RECORDS` rows for one file."""
    return [
        {
            "file_name": file_name,
            "record_no": first_no + step * position,
            "record_text": text,
        }
        for position, text in enumerate(texts)
    ]


def make_arrow_table(table: Table, rows: Iterable[Row]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema.toNullable()))


def make_df(spark: SparkSession, table: Table, rows: Iterable[Row]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table, rows), table.schema.toNullable()
    )


def make_df_from_columns(spark: SparkSession, **columns: Sequence[object]) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def write_parquet(path: Path, table: Table, rows: Iterable[Row]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)


def write_dataset(
    data_dir: Path, tables: Mapping[str, list[Row]], files: int = 1
) -> str:
    """Write a Parquet dataset and return its path. Tables missing from `tables` are written empty."""
    for name, table in DATASET_TABLES.items():
        for part in range(files):
            path = data_dir / f"{name}.parquet" / f"part-{part}.parquet"
            write_parquet(path, table, tables.get(name, [])[part::files])
    return str(data_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of `df` as tuples, in the order Spark returns them."""
    return [tuple(row) for row in df.select(*columns or ["*"]).collect()]


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        rows(df, *columns), key=lambda row: [(value is None, value) for value in row]
    )
