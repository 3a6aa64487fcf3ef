import random
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, desc_nulls_last, ntile

from lakelayers.operators.frames import literal_frame
from lakelayers.operators.ranking import (
    add_approximate_quantile_scores,
    add_quantile_scores,
    add_running_total,
    add_surrogate_key,
)
from tests.support import to_multiset

pytestmark = pytest.mark.usefixtures("large_table_plans")


def make_customers_df(spark, size):
    rng = random.Random(size)
    amounts = [
        None,
        Decimal("-1"),
        Decimal("0.000001"),
        Decimal("0.000002"),
        Decimal(10**21),
    ]
    days = [None, date(2024, 1, 1), date(2024, 1, 2)]
    rows = [
        (key, rng.choice(amounts), rng.choice(days))
        for key in rng.sample(range(-500, 500), size)
    ]
    return literal_frame(spark, rows, "id bigint, amount decimal(38,6), day date")


@pytest.mark.parametrize("size", [0, 300])
def test_surrogate_keys_are_consecutive_across_range_partitions(spark, size):
    df = make_customers_df(spark, size)
    ids = sorted(key for (key,) in to_multiset(df, "id"))
    assert to_multiset(
        add_surrogate_key(df, ["id"], "number"), "number", "id"
    ) == Counter(enumerate(ids, 1))


@pytest.mark.parametrize(
    ("size", "descending"),
    [(0, True), (3, False), (7, True), (203, True), (204, False)],
)
def test_quantile_scores_equal_ntile(spark, size, descending):
    df = make_customers_df(spark, size)
    measures = {"by_amount": "amount", "by_day": "day"}
    sort_order = desc_nulls_last if descending else asc_nulls_first
    ntile_cols = {
        score: ntile(5).over(Window.orderBy(sort_order(measure), "id"))
        for score, measure in measures.items()
    }
    assert to_multiset(
        add_quantile_scores(df, "id", measures, descending=descending)
    ) == to_multiset(df.withColumns(ntile_cols))


def test_approximate_scores_are_equal_for_tied_values(spark):
    values = [1] * 50 + list(range(2, 52))
    scored_df = add_approximate_quantile_scores(
        literal_frame(spark, [(value,) for value in values], "n int"), {"score": "n"}
    )
    assert to_multiset(scored_df) == Counter(
        (n, 1 + 5 * sum(other > n for other in values) // len(values)) for n in values
    )


@pytest.mark.parametrize("keys", [["day"], []], ids=["by day", "overall"])
def test_running_totals_accumulate_across_range_partitions(spark, keys):
    df = make_customers_df(spark, 300).select("day", "id")
    window = Window.partitionBy(*keys)
    expected_df = df.withColumns(
        {
            "so_far": F.sum("id").over(window.orderBy("id")),
            "all": F.sum("id").over(window),
        }
    )
    assert to_multiset(
        add_running_total(df, keys, ["id"], "id", "so_far", "all")
    ) == to_multiset(expected_df)
