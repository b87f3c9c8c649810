"""Detect anomalous orders using robust z-scores of their quantities, prices and timings.

Each signal is standardised by its median and interquartile range (IQR). Unlike the mean and
standard deviation, these are robust to the outliers being detected.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.analytics.quality import compute_median_prices
from marginbook.functions.times import days_between
from marginbook.operators.checks import AMOUNT_CHECKS
from marginbook.operators.quantiles import exact_percentiles
from marginbook.operators.skew import lookup_join
from marginbook.operators.summary import get_reported_orders
from marginbook.runtime.scratch import stage
from marginbook.window import ReportWindow


class Signal(NamedTuple):
    """A per-order SQL expression and a lower bound on its scale, used when most orders have the same value."""

    value: str
    least_spread: float


SIGNALS = {
    "overpriced": Signal("ln(greatest(highest_price_ratio, 0.01))", 0.1),
    "underpriced": Signal("ln(greatest(lowest_price_ratio, 0.01))", 0.1),
    "markup": Signal("asinh(double(revenue)) - asinh(double(cost))", 0.1),
    "large_quantity": Signal("asinh(largest_qty)", 0.5),
    "small_quantity": Signal("asinh(least(smallest_qty, 1))", 0.25),
    "line_count": Signal("ln(items_count)", 0.5),
    "delivery_time": Signal("asinh(delivery_days)", 0.25),
    "update_time": Signal("asinh(update_days)", 0.25),
}

# Minimum number of line items for a product's median price to be reliable.
_MIN_PRICE_LINES = 5
# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349


def order_anomaly_scores(
    records: DataFrame, items: DataFrame, window: ReportWindow, threshold: float = 5.0
) -> DataFrame:
    """Score each reported order by the signal with the largest absolute robust z-score.

    `main_signal` names that signal. Each signal's signed z-score is in `<signal>_z`, which is 0
    where the signal does not apply. `is_anomaly` flags scores of at least `threshold`, and
    `fails_check` flags orders with a line item that already fails the report's amount checks.
    """
    signals = stage(_compute_signals(records, items, window), "order-signals")
    unpivoted = signals.unpivot([], list(SIGNALS), "signal", "value")
    rounded = unpivoted.selectExpr("signal", "rint(value * 100) / 100 AS value")
    quartiles = exact_percentiles(
        rounded, "signal", "value", {"low": 25, "median": 50, "high": 75}
    )

    z_score_exprs = dict.fromkeys(SIGNALS, "0D")
    for row in quartiles.collect():
        scale = max(
            (row.high - row.low) / _NORMAL_IQR, SIGNALS[row.signal].least_spread
        )
        z_score_exprs[row.signal] = (
            f"coalesce(({row.signal} - {row.median}D) / {scale}D, 0D)"
        )
    score_structs = ", ".join(
        f"struct(abs({z}) AS score, '{name}' AS name)"
        for name, z in z_score_exprs.items()
    )
    return signals.withColumn("main", F.expr(f"greatest({score_structs})")).selectExpr(
        "order_id",
        "external_id",
        "main.score AS anomaly_score",
        f"main.score >= {threshold} AS is_anomaly",
        "main.name AS main_signal",
        "fails_check",
        *[f"{z} AS {name}_z" for name, z in z_score_exprs.items()],
    )


def _compute_signals(
    records: DataFrame, items: DataFrame, window: ReportWindow
) -> DataFrame:
    price_ratio = (
        "CASE WHEN qty > 0 THEN double(revenue) / qty / double(median_price) END"
    )
    orders = get_reported_orders(
        records,
        lookup_join(
            items, compute_median_prices(items, _MIN_PRICE_LINES), "sku", "left"
        ),
        window,
        F.expr(f"max({price_ratio}) AS highest_price_ratio"),
        F.expr(f"min({price_ratio}) AS lowest_price_ratio"),
        F.expr("max(qty) AS largest_qty"),
        F.expr("min(qty) AS smallest_qty"),
        F.expr(f"bool_or({' OR '.join(AMOUNT_CHECKS.values())}) AS fails_check"),
    )
    duration_cols = {
        "delivery_days": days_between("date", "delivered_at"),
        "update_days": days_between("date", "updated_at"),
    }
    signal_exprs = [f"{signal.value} AS {name}" for name, signal in SIGNALS.items()]
    return orders.withColumns(duration_cols).selectExpr(
        "order_id", "external_id", "fails_check", *signal_exprs
    )
