"""Forecast customer behaviour in the months after a cutoff date.

Each model is trained on a window of the same length that ends at the cutoff, with features computed at the start of the
window and labels observed during it. No data on or after the cutoff leaks into a prediction. Actual outcomes are
returned alongside the predictions, as far as the sales data covers them, so a past cutoff serves as a backtest.
"""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expm1, greatest, lit

from lakelayers.learning.features import (
    get_dated_orders,
    log_scale,
    build_features_and_labels,
)
from lakelayers.scratch import materialize, materialize_with_metrics

FEATURES = (
    "days_since_last_order",
    "days_since_first_order",
    "order_count",
    "recent_order_count",
    "past_revenue",
    "usual_gap_days",
    "missed_orders",
)
# Minimal L2 regularization to keep the fit well-defined with constant features or perfect separation.
RIDGE_PENALTY = 1e-3


def repeat_purchase_scores(
    sales: DataFrame, cutoff: date, months: int = 6
) -> DataFrame:
    """Predict each existing customer's repeat purchase probability using logistic regression."""
    scored = _predict(
        sales, cutoff, months, col("bought_again").cast("double"), "binomial"
    )
    return scored.select(
        "customer_id",
        "order_count",
        "days_since_last_order",
        "bought_again",
        col("prediction").alias("purchase_probability"),
    )


def value_forecast(sales: DataFrame, cutoff: date, months: int = 6) -> DataFrame:
    """Predict each existing customer's revenue using linear regression on a log scale.

    The log transform makes each prediction a typical value rather than a mean, so forecasts should not be summed.
    """
    scored = _predict(sales, cutoff, months, log_scale("actual_revenue"), "gaussian")
    predicted = expm1(greatest("prediction", lit(0.0)))
    return scored.select(
        "customer_id",
        "past_revenue",
        "actual_revenue",
        predicted.alias("predicted_revenue"),
    )


def _predict(
    sales: DataFrame, cutoff: date, months: int, label: Column, family: str
) -> DataFrame:
    orders = materialize(get_dated_orders(sales))
    features = array_to_vector(array(*map(log_scale, FEATURES)))
    training_data, label_stats = materialize_with_metrics(
        build_features_and_labels(orders, _add_months(cutoff, -months), cutoff).select(
            *FEATURES, label.alias("label")
        ),
        least=F.min("label"),
        greatest=F.max("label"),
    )
    customers = build_features_and_labels(orders, cutoff, _add_months(cutoff, months))
    if label_stats["least"] == label_stats["greatest"]:
        return customers.withColumn("prediction", lit(label_stats["least"] or 0.0))

    regression = GeneralizedLinearRegression(
        family=family, regParam=RIDGE_PENALTY, tol=1e-3
    )
    model = regression.fit(training_data.withColumn("features", features))
    return model.transform(customers.withColumn("features", features))


def _add_months(day: date, months: int) -> date:
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))
