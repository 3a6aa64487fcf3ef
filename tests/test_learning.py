"""Evaluate the ML models against held-out outcomes on synthetic sales data and the sample tables."""

import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, isnotnull

from lakelayers.learning.clusters import customer_clusters
from lakelayers.learning.forecasts import repeat_purchase_scores, value_forecast
from lakelayers.learning.recommendations import product_recommendations
from lakelayers.operators.frames import literal_frame
from lakelayers.queries import inputs
from lakelayers.scratch import materialize
from lakelayers.sources.landing import Landing
from tests.support import make_sparse_df

SALES_SCHEMA = (
    "sales_order_id bigint, customer_id bigint, order_date date, "
    "product_id bigint, order_qty int, line_total decimal(38,6)"
)
PRODUCT_SCHEMA = "product_id bigint, sell_start_date date, sell_end_date date, discontinued_date date"
OPENING = date(2022, 1, 1)
EARLIER = date(2024, 1, 1)
CUTOFF = date(2024, 7, 1)
END = date(2025, 1, 1)


def generate_sales_lines():
    """Simulate customer acquisition, purchase rates and churn across ten product categories, plus edge cases."""
    rng, lines = random.Random(6), []
    for customer_id in range(1500):
        day = rng.randrange(900)
        category = customer_id % 10
        mean_interval_days = 2 if customer_id == 0 else rng.uniform(15, 300)
        last_day = min(day + rng.expovariate(1 / 600), (END - OPENING).days)
        while day < last_day:
            order_id = len(lines)
            for _ in range(rng.randint(1, 3)):
                product_id = (
                    category * 20 + rng.randrange(20)
                    if rng.random() < 0.8
                    else rng.randrange(200)
                )
                lines.append(
                    (
                        order_id,
                        customer_id,
                        OPENING + timedelta(int(day)),
                        product_id,
                        1,
                        Decimal(5 + product_id),
                    )
                )
            day += rng.expovariate(1 / mean_interval_days)
    edge_cases = [
        (-1, 1, None, 1, 1, Decimal(9)),
        (-2, -2, OPENING, None, None, None),
        (-3, -3, OPENING, 1, -1, Decimal(-9)),
    ]
    return lines + edge_cases


@pytest.fixture(scope="module")
def made_up_shop(spark):
    products = [
        (product_id, None, None, OPENING if product_id == 3 else None)
        for product_id in range(200)
    ]
    return materialize(
        literal_frame(spark, generate_sales_lines(), SALES_SCHEMA)
    ), literal_frame(spark, products, PRODUCT_SCHEMA)


@pytest.fixture(scope="module", params=["made up", "sample"])
def shop(request, spark, data_root, made_up_shop):
    if request.param == "made up":
        return made_up_shop
    landing = Landing(spark, str(data_root / "sf0.1"))
    return materialize(
        inputs.sales(landing).select(*made_up_shop[0].columns)
    ), inputs.products(landing)


def to_pandas(df):
    return df.toArrow().to_pandas()


def logs(values):
    return np.log1p(np.maximum(np.asarray(values, dtype=float), 0))


def area_under_roc(scores, labels):
    positive_count = labels.sum()
    negative_count = (~labels).sum()
    return (scores.rank()[labels].sum() - positive_count * (positive_count + 1) / 2) / (
        positive_count * negative_count
    )


def test_clusters_are_compact_and_assign_customers_to_nearest_centroid(shop):
    customers_pdf = to_pandas(customer_clusters(shop[0], END))
    features = logs(customers_pdf[["days_since_last_order", "order_count", "revenue"]])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids_pdf = pd.DataFrame(features).groupby(customers_pdf.cluster_id).mean()
    assert list(centroids_pdf.index) == [0, 1, 2, 3, 4]

    squared_distances = ((features[:, None] - centroids_pdf.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == customers_pdf.cluster_id).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), customers_pdf.cluster_id].sum()
        <= (features**2).sum() / 2
    )


def test_repeat_purchase_auc_meets_recency_baseline_within_tolerance(shop):
    scores_pdf = to_pandas(repeat_purchase_scores(shop[0], CUTOFF))
    baseline_auc = area_under_roc(
        -scores_pdf.days_since_last_order, scores_pdf.bought_again
    )
    assert (
        area_under_roc(scores_pdf.purchase_probability, scores_pdf.bought_again)
        >= baseline_auc - 0.01
    )


def test_value_forecast_meets_least_squares_baseline_within_tolerance(shop):
    lines_pdf = to_pandas(
        shop[0]
        .where(isnotnull("order_date"))
        .withColumn("line_total", col("line_total").cast("double"))
    )

    def build_rfm_features(as_of_date):
        sales_by_customer = lines_pdf[lines_pdf.order_date < as_of_date].groupby(
            "customer_id"
        )
        recency = sales_by_customer.order_date.max().map(
            lambda last_order_date: (as_of_date - last_order_date).days
        )
        rfm_pdf = pd.concat(
            [
                recency,
                sales_by_customer.sales_order_id.nunique(),
                sales_by_customer.line_total.sum(),
            ],
            axis=1,
        )
        return rfm_pdf.apply(logs).assign(intercept=1)

    train_pdf = build_rfm_features(EARLIER)
    target_revenue = (
        lines_pdf[(lines_pdf.order_date >= EARLIER) & (lines_pdf.order_date < CUTOFF)]
        .groupby("customer_id")
        .line_total.sum()
    )
    weights = np.linalg.lstsq(
        train_pdf, logs(target_revenue.reindex(train_pdf.index, fill_value=0))
    )[0]

    forecast_pdf = to_pandas(value_forecast(shop[0], CUTOFF)).sort_values("customer_id")
    actual = logs(forecast_pdf.actual_revenue)
    baseline_mse = (
        (build_rfm_features(CUTOFF).to_numpy() @ weights - actual) ** 2
    ).mean()
    assert (
        (logs(forecast_pdf.predicted_revenue) - actual) ** 2
    ).mean() <= 1.03 * baseline_mse


@pytest.mark.parametrize("model", [repeat_purchase_scores, value_forecast])
def test_future_data_does_not_leak_into_predictions(made_up_shop, model):
    sales_df = made_up_shop[0]
    with_future_data, without_future_data = (
        to_pandas(model(df, CUTOFF)).sort_values("customer_id").iloc[:, -1].to_numpy()
        for df in (sales_df, sales_df.where(col("order_date") < CUTOFF))
    )
    assert with_future_data == pytest.approx(without_future_data)


def test_recommendations_beat_popularity_baseline_on_held_out_purchases(shop):
    sales_df, products_df = shop
    recommendations_pdf = to_pandas(
        product_recommendations(sales_df, products_df, CUTOFF)
    )
    lines_pdf = to_pandas(sales_df.dropna(subset=["order_date", "product_id"]))
    holdout_pdf = lines_pdf[lines_pdf.order_date >= CUTOFF][
        ["customer_id", "product_id"]
    ].drop_duplicates()
    train_customer_ids = set(lines_pdf[lines_pdf.order_date < CUTOFF].customer_id)
    assert train_customer_ids <= set(recommendations_pdf.customer_id)
    holdout_pdf = holdout_pdf[holdout_pdf.customer_id.isin(train_customer_ids)]
    best_sellers = (
        lines_pdf[lines_pdf.order_date < CUTOFF]
        .groupby("product_id")
        .customer_id.nunique()
        .nlargest(10)
        .index
    )

    assert (recommendations_pdf.groupby("customer_id").size() == 10).all()
    assert (
        len(holdout_pdf.merge(recommendations_pdf))
        > 1.2 * holdout_pdf.product_id.isin(best_sellers).sum()
    )


def test_cold_start_recommendations_cover_every_buyer(spark, made_up_shop):
    yesterday = END - timedelta(days=1)
    sales_df = make_sparse_df(
        spark,
        dict(literal_frame(spark, [], SALES_SCHEMA).dtypes),
        [
            {
                "customer_id": customer_id,
                "sales_order_id": customer_id,
                "order_date": yesterday,
                "product_id": product_id,
            }
            for customer_id, product_id in [(1, 1), (2, 2), (3, None)]
        ],
    )
    recommendations_pdf = to_pandas(
        product_recommendations(sales_df, made_up_shop[1], END)
    )
    assert sorted(recommendations_pdf.customer_id) == [1, 1, 2, 2, 3, 3]


@pytest.mark.parametrize(
    "lines", [[], [(1, 1, OPENING, 1, 1, Decimal(1))]], ids=["no sales", "one sale"]
)
def test_models_handle_insufficient_training_data(spark, made_up_shop, lines):
    sales_df = literal_frame(spark, lines, SALES_SCHEMA)
    assert customer_clusters(sales_df, END).count() == len(lines)
    assert repeat_purchase_scores(sales_df, CUTOFF).count() == len(lines)
    assert product_recommendations(sales_df, made_up_shop[1], END).count() == len(lines)
