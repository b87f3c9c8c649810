"""Order counts per funnel stage and conversion rates between stages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.ratios import percent, percent_label
from marginbook.schemas import STAGES


def count_by_status(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the `order_count` for each status present. Expects one row per order."""
    return orders.groupBy(*by, "status").agg(F.expr("count(*) AS order_count"))


def align_stages(
    counts: DataFrame, stages: Sequence[str] = STAGES, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and stage, with the stage's position in `stage_pos`.

    Stages with no orders get a count of 0, and statuses not in `stages` are dropped.
    """
    status = F.col("status")
    order_count = F.col("order_count")
    stage_counts = F.array(
        *[F.sum(F.when(status == stage, order_count)) for stage in stages]
    )
    return (
        counts.groupBy(*by)
        .agg(stage_counts.alias("per_stage"))
        .select("*", F.posexplode(F.lit(list(stages))).alias("position", "status"))
        .selectExpr(
            *by,
            "position + 1 AS stage_pos",
            "status",
            "coalesce(per_stage[position], 0) AS order_count",
        )
    )


def add_step_conversion(stage_counts: DataFrame) -> DataFrame:
    """Add `step_conv_pct`, each stage's order count as a percentage of the previous stage's.

    The first stage is compared with itself. The result is 0 if the previous stage is empty.
    """
    previous_count = F.coalesce(
        F.lag("order_count").over(Window.orderBy("stage_pos")), "order_count"
    )
    return stage_counts.withColumn(
        "step_conv_pct", percent("order_count", previous_count, on_zero=0)
    )


def add_total_conversion(stage_counts: DataFrame) -> DataFrame:
    """Add `total_conv_pct`, the conversion rate from the first stage, or null if that stage is empty."""
    first_count = F.first("order_count").over(Window.orderBy("stage_pos"))
    return stage_counts.withColumn(
        "total_conv_pct", percent("order_count", first_count)
    )


def status_funnel(orders: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Build the dashboard's status funnel. Expects one row per order.

    Counts reflect current status and are not cumulative: a delivered order does not count as paid,
    so conversion rates can exceed 100%.
    """
    stage_counts = align_stages(count_by_status(orders), stages)
    return add_total_conversion(add_step_conversion(stage_counts)).withColumns(
        {
            "step_conv_label": percent_label("step_conv_pct"),
            "total_conv_label": percent_label("total_conv_pct"),
        }
    )
