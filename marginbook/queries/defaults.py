"""Shared defaults and helpers for the built-in jobs, such as the report date and output store."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from marginbook.operators.lines import join_sellers
from marginbook.operators.summary import get_reported_orders
from marginbook.sources.dataset import Dataset
from marginbook.sources.store import TableStore, create_scratch_store
from marginbook.window import ReportWindow

REPORT_DAY = date(2025, 6, 30)
WINDOW = ReportWindow(REPORT_DAY, days=90)


def get_output_store(spark: SparkSession, output_dir: str | None) -> TableStore:
    return (
        TableStore(spark, output_dir)
        if output_dir
        else create_scratch_store(spark, "output")
    )


def get_orders_with_sellers(
    dataset: Dataset, window: ReportWindow | None, *aggregates: Column
) -> DataFrame:
    """Return the dataset's reported orders with their totals and seller names."""
    return join_sellers(
        get_reported_orders(dataset.records, dataset.items, window, *aggregates),
        dataset.sellers,
    )
