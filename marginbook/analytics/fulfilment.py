"""Fulfilment analytics: order funnels, lead times and open backlog."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.money import total
from marginbook.functions.ratios import percent
from marginbook.functions.times import (
    SECONDS_PER_HOUR,
    cast_to_date,
    seconds_between,
    week_start,
)
from marginbook.operators.changes import build_status_periods, to_status_versions
from marginbook.operators.dedup import select_winners
from marginbook.operators.funnel import align_stages, count_by_status
from marginbook.operators.quantiles import exact_percentiles
from marginbook.operators.skew import semi_join
from marginbook.operators.summary import SUMMARY_KEYS, join_item_totals
from marginbook.schemas import OPEN_STAGES, STAGES


def all_status_counts(orders: DataFrame) -> DataFrame:
    """Count orders by status, flagging funnel stages with `in_funnel`."""
    return count_by_status(orders).withColumn(
        "in_funnel", F.col("status").isin(*STAGES)
    )


def weekly_reached_funnel(orders: DataFrame) -> DataFrame:
    """Count the orders that have `reached` each stage or a later one, by order week and channel."""
    cohort_keys = ["week_start", "channel"]
    funnel_orders = orders.filter(F.col("status").isin(*STAGES)).withColumn(
        "week_start", week_start("date")
    )
    cohort_window = Window.partitionBy(*cohort_keys)
    reached = F.sum("order_count").over(cohort_window.orderBy(F.desc("stage_pos")))
    return (
        align_stages(count_by_status(funnel_orders, by=cohort_keys), by=cohort_keys)
        .withColumn("reached", reached)
        .withColumn(
            "reached_pct", percent("reached", F.sum("order_count").over(cohort_window))
        )
    )


def delivery_lead_times(orders: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of delivery lead time (whole seconds) by channel and seller."""
    lead_times = orders.filter("delivered_at >= date").withColumn(
        "seconds", seconds_between("date", "delivered_at").cast("long")
    )
    return exact_percentiles(
        lead_times,
        SUMMARY_KEYS,
        "seconds",
        {"p50_seconds": 50, "p90_seconds": 90, "p99_seconds": 99},
        F.expr(
            "double(sum(CAST(seconds AS decimal(18,0)) * copies)) / sum(copies) AS mean_seconds"
        ),
    ).withColumnRenamed("observations", "deliveries")


def delivery_curve(orders: DataFrame, as_of: date) -> DataFrame:
    """Estimate the cumulative percentage of orders delivered, by channel and elapsed calendar days.

    Using only delivered orders understates lead times, because slow orders are still open. This
    Kaplan-Meier estimate treats orders that are open on `as_of` as right-censored. Orders that
    closed without a delivery time are excluded.
    """
    report_day = F.lit(as_of)
    delivered_on = cast_to_date("delivered_at")
    is_eligible = F.coalesce(
        F.expr("delivered_at >= date"), F.col("status").isin(*OPEN_STAGES)
    )
    duration_counts = (
        orders.filter(is_eligible & (cast_to_date("date") <= report_day))
        .groupBy(
            "channel",
            F.datediff(F.least(delivered_on, report_day), cast_to_date("date")).alias(
                "days"
            ),
        )
        .agg(
            F.expr("count(*) AS orders"),
            F.count_if(delivered_on <= report_day).alias("deliveries"),
        )
    )
    channel_window = Window.partitionBy("channel")
    survival_prob = F.product(F.expr("1 - deliveries / waiting")).over(
        channel_window.orderBy("days")
    )
    return (
        duration_counts.withColumn(
            "waiting", F.sum("orders").over(channel_window.orderBy(F.desc("days")))
        )
        .filter("deliveries > 0")
        .select("channel", "days", "waiting", "deliveries")
        .withColumn("delivered_pct", 100 * (1 - survival_prob))
    )


def daily_open_backlog(
    records: DataFrame, items: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the end-of-day count and revenue of open orders by day and channel.

    An order closes at `delivered_at` or, if that is null and its status is not open, at
    `updated_at`. Each order contributes one open and one close event to a running total, which
    avoids exploding it into a row for every day it is open.
    """
    deltas = _compute_backlog_deltas(
        join_item_totals(select_winners(records), items, how="left"),
        first_day,
        last_day,
    )
    deltas_by_day = (
        "map_from_entries(collect_list(struct(day, struct(orders, revenue)))) AS by_day"
    )
    running_window = "OVER (PARTITION BY channel ORDER BY backlog_day)"
    return (
        deltas.groupBy("channel")
        .agg(F.expr(deltas_by_day))
        .withColumn(
            "backlog_day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
        )
        .selectExpr(
            "backlog_day", "channel", "try_element_at(by_day, backlog_day) AS net"
        )
        .selectExpr(
            "backlog_day",
            "channel",
            f"coalesce(sum(net.orders) {running_window}, 0) AS open_orders",
            f"coalesce(sum(net.revenue) {running_window}, 0) AS open_revenue",
        )
    )


def _compute_backlog_deltas(
    orders: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the net change in backlog `orders` and `revenue` by channel and `day`.

    Events before the range are clamped to `first_day`. Later events and missing close dates map to
    the day after `last_day`. Each channel thus has at most one row per day and at least one overall.
    """
    is_closed = ~F.col("status").isin(*OPEN_STAGES)
    closed_at = F.coalesce("delivered_at", F.when(is_closed, F.col("updated_at")))
    end_exclusive = F.lit(last_day + timedelta(days=1))
    opened_on = F.least(
        F.greatest(cast_to_date("date"), F.lit(first_day)), end_exclusive
    )
    closed_on = F.greatest(F.least(cast_to_date(closed_at), end_exclusive), opened_on)
    open_close_events = F.stack(
        F.lit(2), opened_on, F.lit(1), closed_on, F.lit(-1)
    ).alias("day", "sign")
    return (
        orders.select("channel", "revenue", open_close_events)
        .groupBy("channel", "day")
        .agg(F.expr("sum(sign) AS orders"), total("sign * revenue", "revenue"))
    )


def status_transition_times(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Count each status transition and compute the mean and maximum hours spent in the prior status."""
    # Skip unchanged records: they have a single version and therefore no transitions.
    versions = to_status_versions(semi_join(records, changes, "id")).union(
        to_status_versions(changes)
    )
    transitions = build_status_periods(versions).filter("valid_to IS NOT NULL")
    return (
        transitions.withColumn("seconds", seconds_between("valid_from", "valid_to"))
        .groupBy(F.expr("status AS from_status"), F.expr("next_status AS to_status"))
        .agg(
            F.expr("count(*) AS transitions"),
            F.expr("count(DISTINCT id) AS record_count"),
            F.expr(
                f"double(sum(seconds)) / count(*) / {SECONDS_PER_HOUR} AS mean_hours"
            ),
            F.expr(f"double(max(seconds)) / {SECONDS_PER_HOUR} AS max_hours"),
        )
    )
