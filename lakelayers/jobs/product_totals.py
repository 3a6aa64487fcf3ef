"""Sales totals per product, maintained incrementally from a change feed."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    concat_ws,
    count,
    lit,
    struct,
    to_json,
    xxhash64,
)

from lakelayers.jobs.feeds import LAST_CHANGE_DATE
from lakelayers.operators.merge import distinct_keys
from lakelayers.plans.product_totals import (
    corrected_product_days,
    daily_product_totals,
    product_totals,
)
from lakelayers.sources.warehouse import GOLD, Warehouse

# Property of the daily table that stores the checksum of the last applied changes.
_LAST_CHANGES = "last_changes"


class ProductTotals:
    """Maintains ``gold.product_totals`` and its daily aggregates. ``touched`` flags products in the latest changes."""

    def __init__(self, warehouse: Warehouse):
        self.days = warehouse.keyed_table(GOLD, "product_days", ["product_id"])
        self.totals = warehouse.table(GOLD, "product_totals")

    def read(self) -> DataFrame:
        return self.totals.read()

    def rebuild(self, sales: DataFrame) -> ProductTotals:
        """Rebuild both tables from ``sales``. The watermark resets last, so :meth:`apply` retries a failed rebuild."""
        self.days.replace(daily_product_totals(sales), properties={_LAST_CHANGES: None})
        self.totals.replace(
            product_totals(self.days.read()).withColumn("touched", lit(False))
        )
        self.days.set_properties(**{LAST_CHANGE_DATE: ""})
        return self

    def apply(
        self, changes: DataFrame, sales_before: DataFrame, run_date: date
    ) -> ProductTotals:
        """Apply the ``changes`` that the refresh on ``run_date`` made to ``sales_before``.

        Adding deltas is not idempotent, so the daily table stores the last applied date as a watermark. Totals are
        recomputed from that table for affected products only. If the same date is rerun with different changes, such
        as after a second refresh, the totals are rebuilt from ``sales_before`` and only the new changes are applied.
        """
        keys = ["product_id"]
        properties = self.days.properties()
        checksum = _compute_checksum(changes)
        if (
            properties[LAST_CHANGE_DATE] == str(run_date)
            and properties.get(_LAST_CHANGES) != checksum
        ):
            self.rebuild(sales_before)
        if self.days.properties()[LAST_CHANGE_DATE] < str(run_date):
            apply_changes = partial(
                corrected_product_days, changes=changes, sales_before=sales_before
            )
            self.days.merge(
                changes,
                apply_changes,
                {LAST_CHANGE_DATE: str(run_date), _LAST_CHANGES: checksum},
                may_remove=True,
            )

        affected_df = distinct_keys(changes, keys)
        unchanged_df = (
            self.read()
            .join(affected_df, keys, "anti")
            .withColumn("touched", lit(False))
        )
        updated_df = product_totals(
            self.days.read().join(affected_df, keys, "semi")
        ).withColumn("touched", lit(True))
        self.totals.replace(unchanged_df.unionByName(updated_df))
        return self


def _compute_checksum(df: DataFrame) -> str:
    """Return the row count combined with an order-independent checksum of the rows."""
    return df.agg(
        concat_ws(":", count("*"), bit_xor(xxhash64(to_json(struct("*")))))
    ).first()[0]
