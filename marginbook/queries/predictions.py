"""Machine learning jobs. They have no SQL equivalent, so tests check them against accuracy targets."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from marginbook.models import (
    anomalies,
    duplicates,
    forecast,
    markup,
    outcomes,
    segments,
)
from marginbook.operators.dedup import select_winners
from marginbook.operators.lines import order_lines
from marginbook.operators.summary import get_reported_orders
from marginbook.queries.defaults import REPORT_DAY, WINDOW
from marginbook.sources.dataset import Dataset
from marginbook.window import ReportWindow


def cancellation_risk(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Predict cancellation risk for the current month's orders, training on earlier months."""
    dataset = Dataset(spark, data_dir)
    orders = get_reported_orders(dataset.records, dataset.items, window=None)
    return outcomes.cancellation_risk(orders, predict_from=as_of.replace(day=1))


def delivery_time_estimate(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Predict days to delivery for the current and previous month's orders, training on earlier months.

    The previous month is excluded from training because its slow deliveries are still outstanding.
    """
    dataset = Dataset(spark, data_dir)
    orders = get_reported_orders(dataset.records, dataset.items, window=None)
    previous_month_start = (as_of.replace(day=1) - timedelta(days=1)).replace(day=1)
    return outcomes.delivery_time_estimate(orders, predict_from=previous_month_start)


def channel_order_forecast(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Forecast the current month's daily orders per channel from earlier months, alongside actuals."""
    orders = select_winners(Dataset(spark, data_dir).records)
    return forecast.channel_order_forecast(orders, as_of.replace(day=1), as_of)


def order_segments(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Cluster reported orders into six segments by size, revenue and margin rate."""
    dataset = Dataset(spark, data_dir)
    return segments.order_segments(
        get_reported_orders(dataset.records, dataset.items, window)
    )


def seller_markup_index(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Estimate each seller's markup, controlling for product mix."""
    dataset = Dataset(spark, data_dir)
    return markup.seller_markup_index(
        order_lines(dataset.records, dataset.items, dataset.sellers, window)
    )


def order_anomaly_scores(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Compute anomaly scores for reported orders from their quantities, prices and times."""
    dataset = Dataset(spark, data_dir)
    return anomalies.order_anomaly_scores(dataset.records, dataset.items, window)


def probable_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate orders with different keys, training on records that share a key."""
    dataset = Dataset(spark, data_dir)
    return duplicates.probable_duplicate_orders(dataset.records, dataset.items)
