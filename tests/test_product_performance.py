from datetime import date
from decimal import Decimal

from pyspark.sql.functions import lit

from lakelayers.plans import gold, silver
from lakelayers.plans.source_tables import PRODUCT
from tests.support import (
    to_multiset,
    make_landing_df,
    make_order_lines_df,
    count_shuffled_rows,
)


def test_metrics_are_aggregated_per_product_before_shuffle(spark):
    sales_df = make_order_lines_df(spark, 4_000).withColumn(
        "order_date", lit(date(2024, 1, 1))
    )
    products_df = silver.products(
        make_landing_df(
            spark, PRODUCT, [{"product_id": n, "product_name": "p"} for n in range(3)]
        )
    )
    performance_df = gold.product_performance(sales_df, products_df)
    assert 0 < count_shuffled_rows(performance_df, carrying="sum") < 20
    assert to_multiset(
        performance_df, "product_id", "total_orders", "total_revenue"
    ) == {
        (0, 1_000, Decimal(2_000)): 1,
        (1, 1_000, Decimal(2_000)): 1,
        (2, None, None): 1,
    }
