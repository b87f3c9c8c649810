"""Read a folder of Parquet tables, each named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marginbook.runtime.filesystem import literal
from marginbook.schemas import (
    CSV_RECORDS,
    ORDER_CHANGES,
    ORDER_ITEMS,
    ORDERS,
    SELLERS,
    Table,
)

_CSV_RECORD_TABLES = {
    SELLERS.name: "seller_csv",
    ORDERS.name: "order_csv",
    ORDER_ITEMS.name: "item_csv",
}


@dataclass(frozen=True)
class Dataset:
    """Reads tables with their declared schemas. Only the tables that a job accesses have to exist."""

    spark: SparkSession
    folder: str

    @property
    def sellers(self) -> DataFrame:
        return self._read("sellers", SELLERS)

    @property
    def records(self) -> DataFrame:
        return self._read("order_records", ORDERS)

    @property
    def items(self) -> DataFrame:
        return self._read("order_items", ORDER_ITEMS)

    @property
    def changes(self) -> DataFrame:
        """Changes to order records, received after the `records` snapshot."""
        return self._read("order_updates", ORDER_CHANGES)

    @property
    def added_items(self) -> DataFrame:
        """Line items received after the `items` snapshot."""
        return self._read("item_additions", ORDER_ITEMS)

    def csv_records(self, table: Table) -> DataFrame:
        """Read the raw CSV records delivered for one of the three input tables."""
        return self._read(_CSV_RECORD_TABLES[table.name], CSV_RECORDS)

    def _read(self, name: str, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(
            literal(f"{self.folder}/{name}.parquet")
        )
