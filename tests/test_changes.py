import random
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from lakelayers.jobs.build import build_layer
from lakelayers.jobs.feeds import (
    follow_feed,
    publish_changes,
    publish_silver_feed,
    compute_silver_changes,
    get_silver_state,
)
from lakelayers.jobs.ingest import ingest_tables
from lakelayers.jobs.product_totals import ProductTotals
from lakelayers.operators.changes import apply_changes, diff_snapshots
from lakelayers.operators.frames import literal_frame
from lakelayers.plans.source_tables import ORDER_HEADER, ORDER_LINE
from lakelayers.sources.landing import Landing, land
from tests.support import to_multiset, make_landing_df, count_shuffled_rows

SALES = "silver_salesorder"
KEY = ["sales_order_detail_id"]
SCHEMA = "id int, letter string"
SALES_SCHEMA = "line int, sales_order_id int, order_date date, product_id int, order_qty int, line_total decimal(38,6)"


def test_diff_snapshots_emits_pre_and_post_images_and_is_null_safe(spark):
    before_df = literal_frame(spark, [(1, None), (2, None), (3, None)], SCHEMA)
    after_df = literal_frame(spark, [(1, None), (2, "b"), (4, None)], SCHEMA)
    assert to_multiset(diff_snapshots(before_df, after_df, ["id"])) == Counter(
        [
            (2, None, "update_preimage"),
            (2, "b", "update_postimage"),
            (3, None, "delete"),
            (4, None, "insert"),
        ]
    )


def test_replica_resumes_change_feed_from_last_position(spark, warehouse):
    rng = random.Random(5)
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    snapshots = [
        [],
        *(
            [(key, rng.choice(["a", "b", None])) for key in rng.sample(range(20), 12)]
            for _ in days
        ),
    ]
    feed = warehouse.table("feeds", "letters")
    for day, before, after in zip(days, snapshots, snapshots[1:]):
        changes_df = diff_snapshots(
            literal_frame(spark, before, SCHEMA),
            literal_frame(spark, after, SCHEMA),
            ["id"],
        )
        publish_changes(feed, changes_df, day)

    replica = follow_feed(
        feed, warehouse.keyed_table("silver", "letters", ["id"]), before=days[1]
    )
    assert to_multiset(replica.read(), "id", "letter") == Counter(snapshots[1])
    assert to_multiset(follow_feed(feed, replica).read(), "id", "letter") == Counter(
        snapshots[3]
    )
    files = to_multiset(replica.files())
    assert to_multiset(follow_feed(feed, replica).files()) == files


def test_replica_applies_republished_day(spark, warehouse):
    feed = warehouse.table("feeds", "letters")
    replica = warehouse.keyed_table("silver", "letters", ["id"])

    def publish_and_assert_synced(day, before, after):
        changes_df = diff_snapshots(
            literal_frame(spark, before, SCHEMA),
            literal_frame(spark, after, SCHEMA),
            ["id"],
        )
        publish_changes(feed, changes_df, date(2024, 1, day))
        assert to_multiset(
            follow_feed(feed, replica).read(), "id", "letter"
        ) == Counter(after)

    baseline = [(1, "a"), (2, "a"), (3, "a")]
    publish_and_assert_synced(1, [], baseline)
    publish_and_assert_synced(2, baseline, [(1, "b"), (3, "a"), (4, "a")])
    # The rerun reverts an update, a delete and an insert, so none of those keys appear in its change set.
    publish_and_assert_synced(2, baseline, [(1, "a"), (2, "a"), (3, "c")])
    publish_and_assert_synced(2, baseline, baseline)
    publish_and_assert_synced(3, baseline, [(1, "d")])


def test_silver_feed_shuffles_only_affected_lines_and_reproduces_next_snapshot(
    spark, warehouse, tmp_path
):
    landing = Landing(spark, str(tmp_path / "landing"))
    days = [date(2024, 1, day) for day in (1, 2, 3)]

    def load_silver(day, customers, quantities):
        headers = [
            {"sales_order_id": order, "customer_id": customer}
            for order, customer in customers.items()
        ]
        lines = [
            {"sales_order_detail_id": n, "sales_order_id": n // 2, "order_qty": q}
            for n, q in quantities.items()
        ]
        for source, records in ((ORDER_HEADER, headers), (ORDER_LINE, lines)):
            land(
                make_landing_df(spark, source, records).coalesce(1),
                landing.path(source.name),
                day,
            )
        ingest_tables(
            landing, warehouse, [ORDER_HEADER, ORDER_LINE], new_loads_only=True
        )
        return build_layer(warehouse, "silver", only=[SALES])[SALES].drop("_loaded_at")

    def replay_changes(changes_df, snapshot_df):
        versioned_dfs = (
            df.withColumn("run", lit(run))
            for run, df in enumerate([snapshot_df, changes_df])
        )
        return to_multiset(apply_changes(*versioned_dfs, KEY, "run").drop("run"))

    day1_df = load_silver(
        days[0], dict.fromkeys(range(1_000), 7), dict.fromkeys(range(2_000), 1)
    )
    assert to_multiset(
        publish_silver_feed(warehouse, SALES, days[0]), "change_type"
    ) == {("insert",): 2_000}
    day1_state = get_silver_state(warehouse, SALES)
    day2_df = load_silver(
        days[1], {10: 8, 500: None, 1_000: 7}, {0: 1, 901: 2, 2_000: 1}
    )
    assert (
        0
        < count_shuffled_rows(
            compute_silver_changes(
                warehouse, SALES, day1_state, get_silver_state(warehouse, SALES)
            )
        )
        < 20
    )
    changes_df = publish_silver_feed(warehouse, SALES, days[1])
    assert changes_df.count() == 3 * 2 + 2 + 1 and replay_changes(
        changes_df, day1_df
    ) == to_multiset(day2_df)

    load_silver(days[2], {}, {5: 9})
    publish_silver_feed(warehouse, SALES, days[2])
    corrected_df = load_silver(days[1], {}, {})
    assert replay_changes(
        publish_silver_feed(warehouse, SALES, days[2]), day2_df
    ) == to_multiset(corrected_df)


def generate_random_sales(rng):
    order_dates = {
        order: rng.choice([None, date(2024, 1, 1), date(2024, 1, 2)])
        for order in range(8)
    }
    order_by_line = {line: rng.randrange(8) for line in rng.sample(range(40), 25)}
    amounts = [None, Decimal("1.5"), Decimal("-2")]
    return [
        (
            line,
            order,
            order_dates[order],
            rng.choice([None, *range(12)]),
            rng.choice([None, 2]),
            rng.choice(amounts),
        )
        for line, order in order_by_line.items()
    ]


def compute_expected_totals(sales):
    def agg(lines, column_index, agg_func):
        values = [
            line[column_index] for line in lines if line[column_index] is not None
        ]
        return agg_func(values) if values else None

    totals = Counter()
    for product in {line[3] for line in sales} - {None}:
        group = [line for line in sales if line[3] == product]
        num_orders = len({line[1] for line in group})
        totals[
            product,
            agg(group, 4, sum),
            agg(group, 5, sum),
            num_orders,
            agg(group, 2, min),
            agg(group, 2, max),
        ] += 1
    return totals


@pytest.mark.parametrize("deliveries", [1, 2])
def test_incremental_totals_are_idempotent_and_match_full_rebuild(
    spark, warehouse, deliveries
):
    rng = random.Random(deliveries)
    old_sales = generate_random_sales(rng)
    new_sales = generate_random_sales(rng)
    before_df = literal_frame(spark, old_sales, SALES_SCHEMA)
    after_df = literal_frame(spark, new_sales, SALES_SCHEMA)
    changes_df = warehouse.store(
        "feeds", "sales", diff_snapshots(before_df, after_df, ["line"])
    )
    totals = ProductTotals(warehouse).rebuild(before_df)
    for _ in range(deliveries):
        totals.apply(changes_df, before_df, date(2024, 2, 1))
    assert to_multiset(totals.read().drop("touched")) == compute_expected_totals(
        new_sales
    )


def test_totals_handle_same_day_rerun_with_different_changes(spark, warehouse):
    rng = random.Random(3)
    before_df = literal_frame(spark, generate_random_sales(rng), SALES_SCHEMA)
    totals = ProductTotals(warehouse).rebuild(before_df)
    for sales in (generate_random_sales(rng), generate_random_sales(rng)):
        changes_df = diff_snapshots(
            before_df, literal_frame(spark, sales, SALES_SCHEMA), ["line"]
        )
        totals.apply(
            warehouse.store("feeds", "sales", changes_df), before_df, date(2024, 2, 1)
        )
        assert to_multiset(totals.read().drop("touched")) == compute_expected_totals(
            sales
        )
