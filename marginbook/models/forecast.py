"""Forecast daily orders per channel using a linear trend with multiplicative weekday seasonality.

All channels are fitted at once using window aggregates over one row per channel and calendar day.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.times import cast_to_date

_CHANNEL_WINDOW = "OVER (PARTITION BY channel)"
_CHANNEL_WEEKDAY_WINDOW = "OVER (PARTITION BY channel, weekday(forecast_day))"

# Pseudo-count added to each weekday to shrink the seasonal factors of low-volume channels towards 1.
_WEEKDAY_PRIOR = 10
# Days more than this many Poisson standard deviations above the initial fit are treated as
# promotions and capped before refitting.
_PROMOTION_DEVIATIONS = 3


def channel_order_forecast(
    orders: DataFrame, first_day: date, last_day: date, half_life_days: int = 365
) -> DataFrame:
    """Return `forecast_orders` and `actual_orders` for each channel and day in the date range.

    The model is fitted on all days before the range, with weights that halve every `half_life_days`.
    Days without orders count as 0. Channels with no orders before the range are excluded.
    """
    first_day_sql = f"DATE '{first_day}'"
    last_day_sql = f"DATE '{last_day}'"
    daily_counts = orders.groupBy(
        "channel", cast_to_date("date").alias("forecast_day")
    ).count()
    history = daily_counts.filter(f"forecast_day < {first_day_sql}")
    date_spine = (
        history.groupBy("channel")
        .agg(F.expr(f"least(min(forecast_day), {first_day_sql} - 28) AS start"))
        .selectExpr(
            "channel", f"explode(sequence(start, {last_day_sql})) AS forecast_day"
        )
    )
    series = date_spine.join(
        daily_counts, ["channel", "forecast_day"], "left"
    ).selectExpr(
        "channel",
        "forecast_day",
        "coalesce(count, 0) AS actual_orders",
        f"datediff(forecast_day, {first_day_sql}) AS day_no",
        f"if(forecast_day < {first_day_sql}, pow(2, datediff(forecast_day, {first_day_sql}) / {half_life_days}), 0) AS weight",
        f"CASE WHEN forecast_day < {first_day_sql} THEN double(coalesce(count, 0)) END AS observed",
    )
    upper_bound = (
        f"forecast_orders + {_PROMOTION_DEVIATIONS} * sqrt(forecast_orders + 1)"
    )
    capped = _fit(series).withColumn(
        "observed", F.expr(f"if(observed > {upper_bound}, {upper_bound}, observed)")
    )
    forecast = _fit(capped).filter("day_no >= 0")
    return forecast.select(
        "channel", "forecast_day", "actual_orders", "forecast_orders"
    )


def _fit(series: DataFrame) -> DataFrame:
    def weighted_mean(expression: str) -> str:
        return f"(sum(weight * {expression}) {_CHANNEL_WINDOW} / sum(weight) {_CHANNEL_WINDOW})"

    baseline = f"{weighted_mean('observed')} * sum(weight) {_CHANNEL_WEEKDAY_WINDOW}"
    weekday_factor = f"(sum(weight * observed) {_CHANNEL_WEEKDAY_WINDOW} + {_WEEKDAY_PRIOR}) / ({baseline} + {_WEEKDAY_PRIOR})"
    deseasonalised = "observed / weekday_factor"
    trend = f"{weighted_mean(deseasonalised)} + {weighted_mean(f'{deseasonalised} * centred')} / {weighted_mean('centred * centred')} * centred"
    features = series.withColumns(
        {
            "weekday_factor": F.expr(weekday_factor),
            "centred": F.expr(f"day_no - {weighted_mean('day_no')}"),
        }
    )
    return features.withColumn(
        "forecast_orders", F.expr(f"greatest(({trend}) * weekday_factor, 0D)")
    )
