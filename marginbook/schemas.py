"""Input table schemas and the status and placeholder constants used by the reports."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

# Order statuses in lifecycle order. Any other status is excluded from the funnel.
STAGES = ("created", "paid", "prod_started", "shipped", "delivered")
OPEN_STAGES = STAGES[:-1]
DELIVERED = STAGES[-1]
CANCELLED = "cancelled"

# Placeholder name used when the seller ID is null or has no match in the sellers table.
UNKNOWN_SELLER = "UNKNOWN_SELLER"

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)


@dataclass(frozen=True)
class Table:
    """An input table definition. Non-nullable fields are required at load time."""

    name: str
    schema: StructType
    primary_key: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]


SELLERS = Table(
    "sellers",
    StructType().add("id", LongType(), False).add("name", StringType(), False),
    primary_key="id",
)

# One row per order record: `id` is unique, the business key `external_id` is not.
ORDERS = Table(
    "orders",
    StructType()
    .add("id", LongType(), False)
    .add("external_id", StringType(), False)
    .add("date", TimestampNTZType(), False)
    .add("channel", StringType(), False)
    .add("seller_id", LongType(), True)
    .add("status", StringType(), False)
    .add("updated_at", TimestampNTZType(), False)
    .add("delivered_at", TimestampNTZType(), True),
    primary_key="id",
)

# `order_id` is a foreign key to `orders.id`. Revenue and cost are line totals, not unit amounts.
ORDER_ITEMS = Table(
    "order_items",
    StructType()
    .add("order_id", LongType(), False)
    .add("sku", StringType(), False)
    .add("qty", LongType(), False)
    .add("revenue", MONEY, False)
    .add("cost", MONEY, False),
)

INPUT_TABLES = (SELLERS, ORDERS, ORDER_ITEMS)

# Each change holds the record's full new state; `change_id` is its sequence number in the change feed.
ORDER_CHANGES = Table(
    "order_changes",
    StructType([*StructType().add("change_id", LongType(), False), *ORDERS.schema]),
)

# Raw CSV records stored as a table. In each file, the record with the lowest `record_no` is the header.
CSV_RECORDS = Table(
    "csv_records",
    StructType()
    .add("file_name", StringType(), False)
    .add("record_no", LongType(), False)
    .add("record_text", StringType(), False),
)
