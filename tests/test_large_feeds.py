"""Test that a large silver table's change feed compares few rows beyond those affected by the loads."""

from datetime import date

import pytest

from lakelayers.jobs.build import build_layer
from lakelayers.jobs.feeds import compute_silver_changes, get_silver_state
from lakelayers.jobs.ingest import ingest_tables
from lakelayers.plans.source_tables import ORDER_HEADER, ORDER_LINE
from lakelayers.sources.landing import Landing, land
from tests.support import (
    to_multiset,
    make_landing_df,
    make_order_lines_df,
    count_shuffled_rows,
)

SALES_TABLE = "silver_salesorder"


@pytest.fixture
def deliver(spark, warehouse, tmp_path, filtered_plans):
    """Provide a function that loads every n-th of 4,000 order lines, rebuilds silver and returns its state."""
    landing = Landing(spark, str(tmp_path / "landing"))
    headers = [
        {"sales_order_id": order_id, "customer_id": 7} for order_id in range(1_000)
    ]
    land(
        make_landing_df(spark, ORDER_HEADER, headers),
        landing.path(ORDER_HEADER.name),
        date(2024, 1, 1),
    )

    def load_and_rebuild(day, step, quantity):
        lines_df = make_order_lines_df(spark, 4_000, quantity).filter(
            f"sales_order_detail_id % {step} = 0"
        )
        land(lines_df, landing.path(ORDER_LINE.name), date(2024, 1, day))
        ingest_tables(
            landing, warehouse, [ORDER_HEADER, ORDER_LINE], new_loads_only=True
        )
        build_layer(warehouse, "silver", only=[SALES_TABLE])
        return get_silver_state(warehouse, SALES_TABLE)

    return load_and_rebuild


def test_load_too_large_to_broadcast_shuffles_only_affected_rows(warehouse, deliver):
    changes_df = compute_silver_changes(
        warehouse,
        SALES_TABLE,
        deliver(1, step=1, quantity=1),
        deliver(2, step=20, quantity=2),
    )
    assert count_shuffled_rows(changes_df) < 2_000
    assert to_multiset(changes_df, "change_type", "order_qty") == {
        ("update_preimage", 1): 200,
        ("update_postimage", 2): 200,
    }


def test_corrected_load_shuffles_only_original_and_replacement_rows(warehouse, deliver):
    deliver(1, step=1, quantity=1)
    previous_state = deliver(2, step=20, quantity=2)
    current_state = deliver(2, step=50, quantity=3)
    changes_df = compute_silver_changes(
        warehouse, SALES_TABLE, previous_state, current_state
    )
    assert count_shuffled_rows(changes_df) < 2_000
    assert to_multiset(changes_df, "change_type", "order_qty") == {
        ("update_preimage", 1): 40,
        ("update_preimage", 2): 200,
        ("update_postimage", 1): 160,
        ("update_postimage", 3): 80,
    }
    state_without_folders = {
        name: previous_state[name] for name in ("location", "loads")
    }
    assert to_multiset(
        compute_silver_changes(
            warehouse, SALES_TABLE, state_without_folders, current_state
        )
    ) == to_multiset(changes_df)
