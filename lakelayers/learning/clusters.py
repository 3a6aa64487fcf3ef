"""Customer segmentation using k-means clustering instead of fixed rules."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    stddev_pop,
    struct,
)

from lakelayers.learning.features import log_scale, compute_rfm_metrics
from lakelayers.scratch import materialize

RFM_COLUMNS = ("days_since_last_order", "order_count", "revenue")


def customer_clusters(
    sales: DataFrame, as_of: date, k: int = 5, seed: int = 1
) -> DataFrame:
    """Return each customer's RFM metrics and a k-means ``cluster_id`` based on their log-scaled, standardized values.

    Clusters are numbered by ascending centroid revenue, so IDs are roughly comparable across runs.
    """
    rfm_df = materialize(compute_rfm_metrics(sales, as_of))
    log_features = [log_scale(name) for name in RFM_COLUMNS]
    stat_exprs = [
        struct(avg(x).alias("mean"), stddev_pop(x).alias("deviation"))
        for x in log_features
    ]
    feature_stats = rfm_df.agg(*stat_exprs).first()
    if not any(stats.deviation for stats in feature_stats):
        return rfm_df.withColumn("cluster_id", lit(0))

    scaled_features = array(
        *(_standardize(x, *stats) for x, stats in zip(log_features, feature_stats))
    )
    features_df = rfm_df.withColumn("features", array_to_vector(scaled_features))
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.01).fit(features_df)

    centroid_revenues = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_revenue = sorted(
        range(len(centroid_revenues)), key=centroid_revenues.__getitem__
    )
    cluster_id = array_position(lit(clusters_by_revenue), col("prediction")) - 1
    return model.transform(features_df).select(
        *rfm_df.columns, cluster_id.cast("int").alias("cluster_id")
    )


def _standardize(value: Column, mean: float, stddev: float) -> Column:
    return (value - mean) / stddev if stddev else lit(0.0)
