"""Test that merging a batch with too many keys to broadcast does not shuffle the rest of the table."""

import pytest

from lakelayers.operators.merge import KeySet
from tests.support import to_multiset, make_order_lines_df, count_shuffled_rows

pytestmark = pytest.mark.usefixtures("filtered_plans")

MERGE_KEYS = ["sales_order_detail_id"]
SCATTERED_ROWS_FILTER = "sales_order_detail_id % 20 = 0"


def test_key_lookup_avoids_full_table_shuffle(spark, warehouse):
    lines_df = warehouse.store("bronze", "lines", make_order_lines_df(spark, 4_000))
    keys = KeySet(lines_df.filter(SCATTERED_ROWS_FILTER), MERGE_KEYS)
    for result_df, condition in (
        (keys.within(lines_df), SCATTERED_ROWS_FILTER),
        (keys.outside(lines_df), f"NOT {SCATTERED_ROWS_FILTER}"),
    ):
        assert count_shuffled_rows(result_df, carrying="order_qty") < 400
        assert to_multiset(result_df) == to_multiset(lines_df.filter(condition))


def test_merge_on_read_overrides_base_rows_without_full_shuffle(spark, warehouse):
    batch_df = make_order_lines_df(spark, 4_000, quantity=2).filter(
        SCATTERED_ROWS_FILTER
    )
    table = warehouse.keyed_table("bronze", "lines", MERGE_KEYS).replace(
        make_order_lines_df(spark, 4_000)
    )
    merged_df = table.merge(batch_df, lambda existing_df: batch_df).read()
    assert count_shuffled_rows(merged_df, carrying="order_qty") < 400
    assert to_multiset(merged_df, "order_qty") == {(1,): 3_800, (2,): 200}
