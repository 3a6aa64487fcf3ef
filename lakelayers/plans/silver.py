"""Silver layer transformations: one cleaned, typed row per key.

Rows are deduplicated before they are filtered, so an older valid row never replaces an invalid latest row. Pass
``deduplicate=False`` for input that is already unique by key, such as a bronze table.

The backfill variants build the narrower tables that are loaded outside the daily job. They apply fewer filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from lakelayers.functions.dates import load_timestamp
from lakelayers.functions.text import full_name, normalize_email
from lakelayers.operators.changes import (
    IN_AFTER,
    IN_BEFORE,
    diff_flagged_snapshots,
    flag_latest_before_and_after,
)
from lakelayers.operators.cleaning import cast_columns, drop_null_rows, trim_columns
from lakelayers.operators.joins import lookup_join
from lakelayers.operators.merge import KeySet
from lakelayers.plans.source_tables import (
    CUSTOMER,
    LOADED_AT,
    MONEY,
    ORDER_HEADER,
    ORDER_LINE,
    PRODUCT,
    RECENCY_COLUMNS,
    TIMESTAMP,
)
from lakelayers.scratch import materialize
from lakelayers.sources.landing import INGEST_DATE

CUSTOMER_COLUMNS = (
    "customer_id",
    "name_style",
    "title",
    "first_name",
    "middle_name",
    "last_name",
    "suffix",
    "company_name",
    "sales_person",
    "email_address",
    "phone",
    "full_name",
    "modified_date",
    LOADED_AT,
)
BACKFILL_CUSTOMER_COLUMNS = (
    "customer_id",
    "title",
    "first_name",
    "middle_name",
    "last_name",
    "email_address",
    "phone",
    "company_name",
    "full_name",
    "modified_date",
    LOADED_AT,
)
PRODUCT_COLUMNS = (
    "product_id",
    "product_name",
    "product_number",
    "color",
    "standard_cost",
    "list_price",
    "product_size",
    "weight",
    "product_category_id",
    "product_model_id",
    "sell_start_date",
    "sell_end_date",
    "discontinued_date",
    "modified_date",
    LOADED_AT,
)
SALES_COLUMNS = (
    "sales_order_detail_id",
    "sales_order_id",
    "sales_order_number",
    "customer_id",
    "order_date",
    "due_date",
    "ship_date",
    "order_status",
    "online_order_flag",
    "purchase_order_number",
    "account_number",
    "ship_to_address_id",
    "bill_to_address_id",
    "ship_method",
    "sub_total",
    "tax_amt",
    "freight",
    "total_due",
    "order_comment",
    "product_id",
    "order_qty",
    "unit_price",
    "unit_price_discount",
    "line_total",
    "modified_date",
    LOADED_AT,
)
SALES_COLUMNS_NOT_BACKFILLED = (
    "purchase_order_number",
    "account_number",
    "ship_to_address_id",
    "bill_to_address_id",
    "ship_method",
    "order_comment",
)

CUSTOMER_TYPES = {"name_style": "boolean", "modified_date": TIMESTAMP}
PRODUCT_TYPES = {
    "standard_cost": MONEY,
    "list_price": MONEY,
    "weight": "decimal(8,2)",
    "sell_start_date": "date",
    "sell_end_date": "date",
    "discontinued_date": "date",
    "modified_date": TIMESTAMP,
}
HEADER_TYPES = {
    "order_date": "date",
    "due_date": "date",
    "ship_date": "date",
    "order_status": "tinyint",
    "online_order_flag": "boolean",
    "sub_total": MONEY,
    "tax_amt": MONEY,
    "freight": MONEY,
    "total_due": MONEY,
    "modified_date": TIMESTAMP,
}
LINE_TYPES = {
    "order_qty": "int",
    "unit_price": MONEY,
    "unit_price_discount": "decimal(5,4)",
    "line_total": "decimal(38,6)",
}


def customers(
    rows: DataFrame, at: datetime | None = None, deduplicate: bool = True
) -> DataFrame:
    """Clean customers: trim text, lowercase the email and add a full name. Blank strings stay empty, not null."""
    trimmed = trim_columns(
        CUSTOMER.newest(rows, deduplicate),
        [
            "title",
            "first_name",
            "middle_name",
            "last_name",
            "suffix",
            "company_name",
            "sales_person",
            "phone",
        ],
    )
    derived_columns = {
        "email_address": normalize_email("email_address"),
        "full_name": full_name("first_name", "middle_name", "last_name"),
        LOADED_AT: load_timestamp(at),
    }
    return (
        cast_columns(trimmed, CUSTOMER_TYPES)
        .withColumns(derived_columns)
        .select(*CUSTOMER_COLUMNS)
    )


def backfill_customers(
    rows: DataFrame, at: datetime | None = None, deduplicate: bool = True
) -> DataFrame:
    return customers(rows, at, deduplicate).select(*BACKFILL_CUSTOMER_COLUMNS)


def products(
    rows: DataFrame, at: datetime | None = None, deduplicate: bool = True
) -> DataFrame:
    """Clean products and drop those whose latest row has a null name."""
    return drop_null_rows(backfill_products(rows, at, deduplicate), ["product_name"])


def backfill_products(
    rows: DataFrame, at: datetime | None = None, deduplicate: bool = True
) -> DataFrame:
    """Trim text and cast dates for all products, including unnamed ones. A blank color or size becomes null."""
    trimmed = trim_columns(
        PRODUCT.newest(rows, deduplicate),
        ["product_name", "product_number"],
        null_if_blank=["color", "product_size"],
    )
    return (
        cast_columns(trimmed, PRODUCT_TYPES)
        .withColumn(LOADED_AT, load_timestamp(at))
        .select(*PRODUCT_COLUMNS)
    )


def sales_lines(
    headers: DataFrame,
    lines: DataFrame,
    at: datetime | None = None,
    deduplicate: bool = True,
) -> DataFrame:
    """Join order lines to cleaned headers, dropping orders with no customer. All sales metrics build on this."""
    orders = _clean_order_headers(ORDER_HEADER.newest(headers, deduplicate))
    joined = _join_lines_to_orders(
        orders, ORDER_LINE.newest(lines, deduplicate), census=lines
    )
    return joined.withColumn(LOADED_AT, load_timestamp(at)).select(*SALES_COLUMNS)


def backfill_sales_lines(
    headers: DataFrame,
    lines: DataFrame,
    at: datetime | None = None,
    deduplicate: bool = True,
) -> DataFrame:
    """Join order lines to untrimmed headers, keeping orders with no customer."""
    orders = ORDER_HEADER.newest(headers, deduplicate)
    joined = _join_lines_to_orders(
        orders, ORDER_LINE.newest(lines, deduplicate), census=lines
    )
    return (
        joined.withColumn(LOADED_AT, load_timestamp(at))
        .select(*SALES_COLUMNS)
        .drop(*SALES_COLUMNS_NOT_BACKFILLED)
    )


def sales_changes(headers: DataFrame, lines: DataFrame, since: date) -> DataFrame:
    """Compute the :func:`sales_lines` change feed for rows landed on or after ``since``, without a load timestamp.

    The input is first filtered to lines that appear in the new loads or whose order header does. A single join then
    produces both the before and after states of those lines.
    """
    is_prior_load = col(INGEST_DATE) < since
    lines_with_new_headers = KeySet(
        headers.filter(~is_prior_load), ORDER_HEADER.keys
    ).within(lines)
    affected_keys = materialize(
        lines_with_new_headers.unionByName(lines.filter(~is_prior_load)).select(
            *ORDER_LINE.keys
        )
    )
    lines = materialize(KeySet(affected_keys, ORDER_LINE.keys).within(lines))
    headers = KeySet(lines, ORDER_HEADER.keys).within(headers)
    orders = _clean_order_headers(
        flag_latest_before_and_after(
            headers, ORDER_HEADER.keys, RECENCY_COLUMNS, is_prior_load
        )
    )
    flagged_lines = flag_latest_before_and_after(
        lines, ORDER_LINE.keys, RECENCY_COLUMNS, is_prior_load
    )
    joined = _join_lines_to_orders(
        orders.withColumn("_order", struct(IN_BEFORE, IN_AFTER)),
        flagged_lines,
        lines,
        of_order=["_order"],
        of_line=[IN_BEFORE, IN_AFTER],
    )
    flags = [
        (col(flag) & col("_order")[flag]).alias(flag) for flag in (IN_BEFORE, IN_AFTER)
    ]
    compared_columns = [name for name in SALES_COLUMNS if name != LOADED_AT]
    return diff_flagged_snapshots(
        joined.select(*compared_columns, *flags), ORDER_LINE.keys
    )


def _clean_order_headers(headers: DataFrame) -> DataFrame:
    return trim_columns(
        drop_null_rows(headers, ["customer_id"]),
        ["sales_order_number", "ship_method"],
        null_if_blank=["purchase_order_number", "account_number", "order_comment"],
    )


def _join_lines_to_orders(
    orders: DataFrame,
    lines: DataFrame,
    census: DataFrame,
    of_order: Sequence[str] = (),
    of_line: Sequence[str] = (),
) -> DataFrame:
    """Inner-join lines to orders, keeping typed business columns, the order's ``modified_date`` and requested extras."""
    return lookup_join(
        cast_columns(lines.select(*ORDER_LINE.columns, *of_line), LINE_TYPES),
        cast_columns(
            orders.select(*ORDER_HEADER.columns, "modified_date", *of_order),
            HEADER_TYPES,
        ),
        ORDER_HEADER.keys,
        "inner",
        spread_by=ORDER_LINE.keys,
        census=census,
    )
