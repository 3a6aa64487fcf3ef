"""Machine learning queries: customer segmentation, forecasts and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakelayers.learning import clusters, forecasts, recommendations
from lakelayers.queries import inputs
from lakelayers.queries.timeline import FORECAST_CUTOFF, TODAY
from lakelayers.sources.landing import Landing


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and revenue."""
    return clusters.customer_clusters(inputs.sales(Landing(spark, data_dir)), TODAY)


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's six-month repeat purchase probability as of midyear, with the actual outcome."""
    return forecasts.repeat_purchase_scores(
        inputs.sales(Landing(spark, data_dir)), FORECAST_CUTOFF
    )


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's midyear revenue forecast for the second half of the year, with the actual revenue."""
    return forecasts.value_forecast(
        inputs.sales(Landing(spark, data_dir)), FORECAST_CUTOFF
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten currently available products that each customer is most likely to buy next."""
    landing = Landing(spark, data_dir)
    return recommendations.product_recommendations(
        inputs.sales(landing), inputs.products(landing), TODAY
    )
