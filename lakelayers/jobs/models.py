"""Silver and gold model definitions: the name, inputs and transformation of each table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from lakelayers.jobs.snapshots import Snapshot
from lakelayers.plans import bronze, gold, marts, silver
from lakelayers.plans.source_tables import (
    ADDRESS,
    CUSTOMER,
    CUSTOMER_ADDRESS,
    ORDER_HEADER,
    ORDER_LINE,
    PRODUCT,
    PRODUCT_MODEL,
    Source,
)
from lakelayers.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse


@dataclass(frozen=True)
class Upstream:
    """Build context that gives a model access to upstream warehouse tables and the run timestamp."""

    warehouse: Warehouse
    at: datetime

    def bronze(self, source: Source) -> DataFrame:
        """Return the source's bronze view, which has one row per key."""
        return bronze.bronze_view(self.table(BRONZE, source.name), source, self.at)

    def history(self, source: Source) -> DataFrame:
        return Snapshot(self.warehouse, source).read()

    def silver(self, name: str) -> DataFrame:
        return self.table(SILVER, f"silver_{name}")

    def table(self, layer: str, name: str) -> DataFrame:
        return self.warehouse.table(layer, name).read()


@dataclass(frozen=True)
class Model:
    """A table fully recomputed by ``definition``. ``inputs`` lists the upstream tables it reads."""

    name: str
    layer: str
    inputs: Sequence[str]
    definition: Callable[[Upstream], DataFrame]


def _sales_model(name: str, transform: Callable[..., DataFrame]) -> Model:
    def build(ctx: Upstream) -> DataFrame:
        return transform(
            ctx.bronze(ORDER_HEADER), ctx.bronze(ORDER_LINE), ctx.at, deduplicate=False
        )

    return Model(name, SILVER, [ORDER_HEADER.name, ORDER_LINE.name], build)


def _cleaning_model(
    name: str, source: Source, transform: Callable[..., DataFrame]
) -> Model:
    return Model(
        name,
        SILVER,
        [source.name],
        lambda ctx: transform(ctx.bronze(source), ctx.at, deduplicate=False),
    )


SILVER_MODELS = (
    _sales_model("silver_salesorder", silver.sales_lines),
    _cleaning_model("silver_customer", CUSTOMER, silver.customers),
    _cleaning_model("silver_product", PRODUCT, silver.products),
)

BACKFILL_MODELS = (
    _sales_model("salesorder", silver.backfill_sales_lines),
    _cleaning_model("customer", CUSTOMER, silver.backfill_customers),
    _cleaning_model("product", PRODUCT, silver.backfill_products),
)

GOLD_MODELS = (
    Model(
        "gold_customer_lifetime_value",
        GOLD,
        ["silver_salesorder", "silver_customer"],
        lambda ctx: gold.customer_lifetime_value(
            ctx.silver("salesorder"), ctx.silver("customer"), ctx.at.date()
        ),
    ),
    Model(
        "fact_sales",
        GOLD,
        ["salesorderdetail_snapshot", "product", "salesorderheader"],
        lambda ctx: marts.fact_sales(
            ctx.history(ORDER_LINE), ctx.bronze(PRODUCT), ctx.bronze(ORDER_HEADER)
        ),
    ),
    Model(
        "gold_sales_summary",
        GOLD,
        ["silver_salesorder"],
        lambda ctx: gold.sales_summary(ctx.silver("salesorder")),
    ),
    Model(
        "gold_product_performance",
        GOLD,
        ["silver_salesorder", "silver_product"],
        lambda ctx: gold.product_performance(
            ctx.silver("salesorder"), ctx.silver("product")
        ),
    ),
    Model(
        "dim_customer",
        GOLD,
        ["customer_snapshot", "customeraddress_snapshot", "address_snapshot"],
        lambda ctx: marts.dim_customer(
            *map(ctx.history, (CUSTOMER, CUSTOMER_ADDRESS, ADDRESS))
        ),
    ),
    Model(
        "dim_product",
        GOLD,
        ["product_snapshot", "productmodel_snapshot"],
        lambda ctx: marts.dim_product(ctx.history(PRODUCT), ctx.history(PRODUCT_MODEL)),
    ),
)
