"""Data-quality audits that supplement the report's four checks."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.money import round_money, total, unit_price
from marginbook.functions.ratios import percent
from marginbook.functions.text import (
    fill_null_label,
    first_matching_label,
    normalize_name,
)
from marginbook.operators.checks import (
    AMOUNT_CHECKS,
    LINE_CHECKS,
    failure_count_aggregates,
    explode_failed_checks,
)
from marginbook.operators.combine import union_with_labels, add_placeholder_rows
from marginbook.operators.dedup import get_top_n_per_group, select_winners
from marginbook.operators.lines import prune_items_by_min_id, join_sellers
from marginbook.operators.ordered import over_preceding, add_running_aggregates_by_id
from marginbook.operators.quantiles import exact_percentiles
from marginbook.operators.skew import lookup_join
from marginbook.operators.summary import get_reported_orders, build_seller_summary
from marginbook.runtime.scratch import stage_if_large
from marginbook.schemas import DELIVERED, ORDER_ITEMS
from marginbook.window import ReportWindow

# Inclusive upper bound on the delay in each lateness bucket; longer delays are labelled `older`.
LATENESS_LIMITS = {
    "on_time": timedelta(0),
    "within_hour": timedelta(hours=1),
    "within_day": timedelta(days=1),
    "within_week": timedelta(days=7),
    "within_month": timedelta(days=30),
}


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row, null and distinct counts, and the count of its most frequent value."""
    return union_with_labels(
        {name: _profile_table(df) for name, df in tables.items()}, "table_name"
    )


def _count_column_values(df: DataFrame) -> DataFrame:
    """Count occurrences of each distinct value in every column, in one scan and one shuffle.

    The table is unpivoted into one value column per data type to avoid casting values to strings.
    """
    types = dict.fromkeys(column_type for _, column_type in df.dtypes)
    value_columns = {
        value_type: f"value_{index}" for index, value_type in enumerate(types)
    }
    cell_structs = []
    for position, (name, column_type) in enumerate(df.dtypes):
        values = ", ".join(
            f"CAST({f'`{name}`' if value_type == column_type else 'NULL'} AS {value_type}) AS {value_column}"
            for value_type, value_column in value_columns.items()
        )
        cell_structs.append(
            f"struct({position} AS position, `{name}` IS NULL AS is_null, {values})"
        )
    return (
        df.selectExpr(f"inline(array({', '.join(cell_structs)}))")
        .groupBy("position", "is_null", *value_columns.values())
        .count()
        .select(
            F.get(F.lit(df.columns), "position").alias("column_name"),
            "is_null",
            "count",
        )
    )


def _profile_table(df: DataFrame) -> DataFrame:
    return (
        add_placeholder_rows(_count_column_values(df), "column_name", df.columns)
        .groupBy("column_name")
        .agg(
            F.expr("coalesce(sum(count), 0) AS row_count"),
            F.expr("coalesce(sum(count) FILTER (WHERE is_null), 0) AS null_count"),
            F.expr("count_if(NOT is_null) AS distinct_count"),
            F.expr("coalesce(max(count) FILTER (WHERE NOT is_null), 0) AS top_count"),
        )
    )


def seller_quality_scorecard(
    records: DataFrame, items: DataFrame, sellers: DataFrame, window: ReportWindow
) -> DataFrame:
    """Count each seller's lines and orders that fail a check, and sum the margin of the passing lines."""
    fails_amount_check = " OR ".join(AMOUNT_CHECKS.values())
    orders = get_reported_orders(
        records,
        items,
        window,
        *failure_count_aggregates(),
        F.expr(f"count_if({fails_amount_check}) AS failing"),
        total(f"if({fails_amount_check}, NULL, revenue - cost)", "clean"),
    )
    # All lines from an unknown seller count as failing.
    is_unknown = LINE_CHECKS["unknown_seller"]
    failing_items = F.expr(f"sum(if({is_unknown}, items_count, failing))")
    return (
        join_sellers(orders, sellers)
        .groupBy("seller")
        .agg(
            *[F.sum(name).alias(name) for name in ("items_count", *AMOUNT_CHECKS)],
            failing_items.alias("failing_items"),
            F.expr(f"count_if({is_unknown} OR failing > 0) AS failing_orders"),
            percent(failing_items, F.sum("items_count")).alias("failing_pct"),
            total(f"if({is_unknown}, NULL, clean)", "clean_margin"),
        )
    )


def order_time_checks(records: DataFrame, as_of: date) -> DataFrame:
    """Flag records whose timestamps are inconsistent with each other, the status or the report date."""
    checks = {
        "update_before_order": "updated_at < date",
        "delivery_before_order": "delivered_at < date",
        "delivered_without_time": f"status = '{DELIVERED}' AND delivered_at IS NULL",
        "time_without_delivered": f"status != '{DELIVERED}' AND delivered_at IS NOT NULL",
        "future_order": f"date >= TIMESTAMP_NTZ '{as_of + timedelta(days=1)}'",
    }
    return explode_failed_checks(records, checks).select(
        "id", "check_name", "external_id"
    )


def get_priced_lines(items: DataFrame) -> DataFrame:
    """Filter to lines with a positive quantity and add `unit_price`."""
    return items.filter("qty > 0").withColumn(
        "unit_price", unit_price("revenue", "qty")
    )


def compute_median_prices(items: DataFrame, min_lines: int) -> DataFrame:
    """Compute the exact `median_price` of SKUs with at least `min_lines` priced lines and a positive median."""
    medians = exact_percentiles(
        get_priced_lines(items), "sku", "unit_price", {"median_price": 50}
    )
    valid_medians = medians.filter(f"observations >= {min_lines} AND median_price > 0")
    return stage_if_large(valid_medians.select("sku", "median_price"), "median-prices")


def unit_price_outliers(
    items: DataFrame, min_lines: int = 10, factor: int = 2
) -> DataFrame:
    """Return lines whose unit price is more than `factor` times above or below the SKU's median."""
    return (
        lookup_join(
            get_priced_lines(items), compute_median_prices(items, min_lines), "sku"
        )
        .filter(
            f"unit_price * {factor} < median_price OR unit_price > median_price * {factor}"
        )
        .select("order_id", "sku", "qty", "revenue", "unit_price", "median_price")
    )


def repeated_item_lines(
    records: DataFrame, items: DataFrame, window: ReportWindow
) -> DataFrame:
    """Return duplicate lines within reported orders and the excess margin they add."""
    orders = select_winners(records, window)
    items = prune_items_by_min_id(items, records, window)
    line_counts = items.groupBy(*ORDER_ITEMS.columns).agg(F.expr("count(*) AS copies"))
    duplicates = stage_if_large(line_counts.filter("copies > 1"), "repeated-lines")
    # Cast the count to a narrower decimal so that the multiplication keeps a scale of 2.
    excess_margin = F.expr("(revenue - cost) * CAST(copies - 1 AS decimal(18,0))")
    reported = lookup_join(
        duplicates, orders.selectExpr("id AS order_id"), "order_id", "left_semi"
    )
    return reported.withColumn("excess_margin", round_money(excess_margin))


def late_record_audit(records: DataFrame) -> DataFrame:
    """Count records by channel and lateness, measured against the latest date among earlier arrivals.

    Arrival order is given by `id`. The tail of the distribution shows the lookback a refresh needs.
    """
    arrivals = add_running_aggregates_by_id(
        records.select("id", "date", "channel"),
        "id",
        seen=over_preceding("max", "date"),
    )
    delay = F.expr("coalesce(seen, date) - date")
    lateness = first_matching_label(
        {name: delay <= limit for name, limit in LATENESS_LIMITS.items()}
    )
    channel_total = F.sum("record_count").over(Window.partitionBy("channel"))
    return (
        arrivals.groupBy(
            "channel", fill_null_label(lateness, "older").alias("lateness")
        )
        .agg(F.expr("count(*) AS record_count"))
        .withColumn("channel_pct", percent("record_count", channel_total))
    )


def seller_name_collisions(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return sellers that share a normalized name, with their reported order count and margin.

    The summary merges sellers with identical names but reports spelling variants separately.
    """
    collisions = (
        sellers.select(
            F.expr("id AS seller_id"), "name", normalize_name("name").alias("name_key")
        )
        .selectExpr(
            "*",
            "count(*) OVER (PARTITION BY name_key) > 1 AS collides",
            "count(*) OVER (PARTITION BY name_key, name) > 1 AS merged_in_report",
        )
        .filter("collides")
        .drop("collides")
    )
    return collisions.join(
        build_seller_summary(orders, by=["seller_id"]), "seller_id", "left"
    ).select(
        *collisions.columns,
        F.expr("coalesce(unique_orders, 0) AS unique_orders"),
        round_money(F.zeroifnull("margin")).alias("margin"),
    )


def audit_sample(orders: DataFrame, per_stratum: int = 25) -> DataFrame:
    """Return a sample of orders stratified by channel and status, with weights for estimating totals.

    Orders are selected by the SHA-256 of `external_id`, so an auditor can reproduce the sample anywhere.
    """
    stratum_keys = ["channel", "status"]
    orders = stage_if_large(
        orders.select("order_id", "external_id", *stratum_keys, "margin"), "orders"
    )
    sample = get_top_n_per_group(
        orders, stratum_keys, [F.sha2("external_id", 256)], per_stratum, "draw"
    )
    weights = orders.groupBy(*stratum_keys).agg(
        F.expr(f"count(*) / least(count(*), {per_stratum}) AS weight")
    )
    return sample.join(weights, stratum_keys).select(*orders.columns, "weight")
