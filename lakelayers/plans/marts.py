"""Star schema with two dimensions and the sales fact table. Source values are not cleaned.

Surrogate keys are consecutive integers starting at 1 and are reassigned on every build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakelayers.functions.text import padded_name
from lakelayers.operators.history import current_versions
from lakelayers.operators.joins import lookup_join
from lakelayers.operators.ranking import add_surrogate_key
from lakelayers.plans.source_tables import (
    CUSTOMER_ADDRESS,
    ORDER_HEADER,
    ORDER_LINE,
    PRODUCT,
)
from lakelayers.scratch import materialize

ADDRESS_ATTRIBUTES = (
    "address_line1",
    "city",
    "state_province",
    "country_region",
    "postal_code",
)
PRODUCT_MEASURES = ("standard_cost", "list_price", "product_size", "weight")
PRODUCT_DATES = ("sell_start_date", "sell_end_date", "discontinued_date")
FACT_PRODUCT_COLUMNS = [
    name
    for name in PRODUCT.columns
    if name not in ("product_category_id", "product_model_id")
]


def dim_customer(
    customer_history: DataFrame, bridge_history: DataFrame, address_history: DataFrame
) -> DataFrame:
    """Return one row per current customer-address pair. Customers without an address are excluded."""
    bridge = current_versions(bridge_history).select(*CUSTOMER_ADDRESS.columns)
    full_name = padded_name("first_name", "middle_name", "last_name").alias("full_name")
    customers = current_versions(customer_history).select("customer_id", full_name)
    addresses = current_versions(address_history).select(
        "address_id", *ADDRESS_ATTRIBUTES
    )

    with_name = lookup_join(
        bridge,
        customers,
        ["customer_id"],
        "inner",
        spread_by=["address_id"],
        census=bridge,
    )
    with_address = lookup_join(
        with_name,
        addresses,
        ["address_id"],
        "inner",
        spread_by=["customer_id"],
        census=bridge,
    )
    dimension = with_address.select(
        "customer_id", "full_name", "address_id", "address_type", *ADDRESS_ATTRIBUTES
    )
    return add_surrogate_key(dimension, CUSTOMER_ADDRESS.keys, "customer_sk")


def products_with_surrogate_key(product_history: DataFrame, *columns: str) -> DataFrame:
    """Return ``product_sk``, ``product_id`` and the given columns for current products."""
    return add_surrogate_key(
        current_versions(product_history).select("product_id", *columns),
        PRODUCT.keys,
        "product_sk",
    )


def dim_product(
    product_history: DataFrame, model_history: DataFrame, keep_natural_key: bool = False
) -> DataFrame:
    """Return one row per current product with its current model, if any. ``keep_natural_key`` adds ``product_id``.

    Surrogate keys are assigned before the join to keep long model descriptions out of the sort.
    """
    products = products_with_surrogate_key(
        product_history,
        "product_name",
        *PRODUCT_MEASURES,
        *PRODUCT_DATES,
        "product_model_id",
    )
    models = current_versions(model_history).select(
        "product_model_id",
        col("model_name").alias("model"),
        col("catalog_description").alias("description"),
    )
    with_model = lookup_join(
        products, models, ["product_model_id"], spread_by=PRODUCT.keys, census=products
    )
    keys = ["product_sk", "product_id"] if keep_natural_key else ["product_sk"]
    return with_model.select(
        *keys, "product_name", *PRODUCT_MEASURES, "model", "description", *PRODUCT_DATES
    )


def fact_sales(
    line_history: DataFrame,
    products: DataFrame,
    headers: DataFrame,
    current_only: bool = False,
) -> DataFrame:
    """Left join all order line versions to ``products`` and ``headers``, which must each have one row per key.

    A changed line appears once per version, which inflates sums over this table. Use ``current_only`` to avoid that.
    """
    lines = (current_versions(line_history) if current_only else line_history).select(
        *ORDER_LINE.columns
    )
    # Join products last to avoid shuffling their photos once per line.
    with_header = lookup_join(
        lines,
        headers.select(*ORDER_HEADER.columns),
        ORDER_HEADER.keys,
        spread_by=ORDER_LINE.keys,
        census=lines,
    )
    enriched = lookup_join(
        with_header,
        products.select(*FACT_PRODUCT_COLUMNS),
        PRODUCT.keys,
        spread_by=ORDER_LINE.keys,
        census=lines,
    )
    return enriched.select(
        *dict.fromkeys(
            [*ORDER_LINE.columns, *FACT_PRODUCT_COLUMNS, *ORDER_HEADER.columns]
        )
    )


def fact_sales_current(
    headers: DataFrame,
    lines: DataFrame,
    customer_keys: DataFrame,
    product_keys: DataFrame,
    deduplicate: bool = True,
) -> DataFrame:
    """Return the latest version of each line with both dimensions' surrogate keys, which are null if unmatched.

    The customer key is matched on customer and ship-to address. It is looked up per order, not per line.
    """
    recipient_keys = ["customer_id", "ship_to_address_id"]
    recipients = customer_keys.select(
        "customer_id", col("address_id").alias("ship_to_address_id"), "customer_sk"
    )
    orders = ORDER_HEADER.newest(headers, deduplicate).select(
        "sales_order_id", "order_date", *recipient_keys
    )
    orders = materialize(
        lookup_join(
            orders,
            recipients,
            recipient_keys,
            spread_by=ORDER_HEADER.keys,
            census=headers,
        )
    )

    fact = ORDER_LINE.newest(lines, deduplicate)
    for lookup, keys in (
        (product_keys.select("product_id", "product_sk"), PRODUCT.keys),
        (orders, ORDER_HEADER.keys),
    ):
        fact = lookup_join(fact, lookup, keys, spread_by=ORDER_LINE.keys, census=lines)
    return fact.select(
        "sales_order_detail_id",
        "sales_order_id",
        col("order_date").cast("date"),
        "customer_id",
        "customer_sk",
        "product_id",
        "product_sk",
        col("order_qty").cast("int"),
        "line_total",
    )
