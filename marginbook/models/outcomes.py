"""Predict order outcomes from features available when the order is placed.

Both models use only the order's channel, seller and line count, which avoids feature leakage.
Coefficients are regularised towards zero, so rare or unseen sellers are treated as average.
"""

from collections.abc import Callable
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.times import days_between, start_of_day
from marginbook.runtime.scratch import stage
from marginbook.schemas import CANCELLED

_FEATURES = {
    "channel_level": "concat('channel ', channel)",
    "seller_level": "concat_ws(' ', 'seller', seller_id)",
    # Round log2(size) to the nearest 1/8 to bucket any order size while keeping cardinality low.
    "log_size": "round(8 * log2(items_count)) / 8",
    "size_level": "concat('size ', ceil(log2(items_count)))",
}


def cancellation_risk(orders: DataFrame, predict_from: date) -> DataFrame:
    """Train on orders placed before `predict_from` and predict cancellation `risk` for the rest."""
    labelled = orders.withColumn("is_cancelled", F.col("status") == CANCELLED)
    train_df, scoring_df = _split(labelled, "is_cancelled", predict_from)
    weighted_examples = train_df.groupBy(
        *_FEATURES, F.expr("double(is_cancelled) AS label")
    ).count()
    model = _fit(weighted_examples, LogisticRegression, shrinkage=2.0)
    if model is None:
        return scoring_df.selectExpr("order_id", "is_cancelled", "0.5D AS risk")
    risk = 1 - vector_to_array("probability")[0]
    return model.transform(scoring_df).select(
        "order_id", "is_cancelled", risk.alias("risk")
    )


def delivery_time_estimate(orders: DataFrame, predict_from: date) -> DataFrame:
    """Predict delivery days for orders from `predict_from` onwards, training on earlier delivered orders."""
    delivery_days = F.when(
        F.expr("delivered_at >= date"), days_between("date", "delivered_at")
    )
    train_df, scoring_df = _split(
        orders.withColumn("actual_days", delivery_days), "actual_days", predict_from
    )
    weighted_examples = (
        train_df.filter("actual_days IS NOT NULL")
        .groupBy(*_FEATURES)
        .agg(F.expr("avg(actual_days) AS label"), F.expr("count(*) AS count"))
    )
    model = _fit(weighted_examples, LinearRegression, shrinkage=2.0)
    predictions = (
        scoring_df.withColumn("prediction", F.lit(0.0))
        if model is None
        else model.transform(scoring_df)
    )
    return predictions.selectExpr(
        "order_id", "actual_days", "greatest(prediction, 0D) AS predicted_days"
    )


def _split(
    orders: DataFrame, label_col: str, split_date: date
) -> tuple[DataFrame, DataFrame]:
    features = [f"{expression} AS {name}" for name, expression in _FEATURES.items()]
    examples = stage(
        orders.selectExpr("order_id", "date", label_col, *features), "examples"
    )
    is_train = F.col("date") < start_of_day(split_date)
    return examples.filter(is_train), examples.filter(~is_train)


def _fit(
    train_df: DataFrame, estimator_cls: Callable[..., Estimator], shrinkage: float
) -> PipelineModel | None:
    """Fit a pipeline on pre-aggregated examples weighted by `count`. Return None for empty input."""
    train_df = stage(train_df, "training-cells")
    num_examples = train_df.agg(F.sum("count")).first()[0]
    if not num_examples:
        return None
    encoder = RFormula(formula=f"label ~ {' + '.join(_FEATURES)}", handleInvalid="keep")
    estimator = estimator_cls(
        weightCol="count",
        regParam=shrinkage / num_examples,
        standardization=False,
        tol=1e-4,
    )
    return Pipeline(stages=[encoder, estimator]).fit(train_df)
