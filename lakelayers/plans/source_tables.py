"""Schemas, primary keys and load types of the nine tables in the shop's database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from lakelayers.operators.cleaning import cast_columns, latest_per_key, drop_null_rows
from lakelayers.sources.landing import INGEST_DATE, Landing

MODIFIED_DATE = "modified_date"
LOADED_AT = "_loaded_at"
# The latest row per key has the greatest modification timestamp, with ties broken by the latest ingest date.
RECENCY_COLUMNS = (MODIFIED_DATE, INGEST_DATE)
PASSWORD_COLUMNS = ("password_hash", "password_salt")

MONEY = "decimal(19,4)"
TIMESTAMP = "timestamp_ntz"
METADATA_COLUMNS = {"row_guid": "string", MODIFIED_DATE: TIMESTAMP, INGEST_DATE: "date"}


@dataclass(frozen=True, eq=False)
class Source:
    """A source table, loaded either incrementally or as full snapshots in which a missing key means a delete.

    ``aliases`` maps unprefixed database column names, such as ``name``, to the declared column names.
    """

    name: str
    keys: tuple[str, ...]
    columns: Mapping[str, str]
    full_copies: bool = True
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def landed_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def landed_schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}"
            for name, data_type in {**self.columns, **METADATA_COLUMNS}.items()
        )

    def landed(self, landing: Landing) -> DataFrame:
        """Read all landed rows using the declared schema."""
        return landing.read(self.name, self.landed_schema)

    def conform(self, df: DataFrame) -> DataFrame:
        """Rename and cast source columns to the declared schema, leaving extra columns unchanged.

        Name matching ignores case and underscores, so ``CustomerID`` becomes ``customer_id``.
        """
        column_types = {
            name: dtype
            for name, dtype in {**self.columns, **METADATA_COLUMNS}.items()
            if name != INGEST_DATE
        }
        name_mapping = {name.replace("_", ""): name for name in column_types} | dict(
            self.aliases
        )
        column_names = [
            name_mapping.get(name.replace("_", "").lower(), name) for name in df.columns
        ]
        return cast_columns(df.toDF(*column_names), column_types)

    def newest(self, df: DataFrame, deduplicate: bool = True) -> DataFrame:
        """Return the latest row per key.

        Bronze tables are already deduplicated, so pass ``deduplicate=False`` for them to avoid a shuffle.
        """
        return (
            latest_per_key(df, self.keys, RECENCY_COLUMNS)
            if deduplicate
            else drop_null_rows(df, self.keys)
        )


ADDRESS = Source(
    "address",
    ("address_id",),
    {
        "address_id": "bigint",
        "address_line1": "string",
        "address_line2": "string",
        "city": "string",
        "state_province": "string",
        "country_region": "string",
        "postal_code": "string",
    },
)

CUSTOMER = Source(
    "customer",
    ("customer_id",),
    {
        "customer_id": "bigint",
        "name_style": "boolean",
        "title": "string",
        "first_name": "string",
        "middle_name": "string",
        "last_name": "string",
        "suffix": "string",
        "company_name": "string",
        "sales_person": "string",
        "email_address": "string",
        "phone": "string",
        "password_hash": "string",
        "password_salt": "string",
    },
)

CUSTOMER_ADDRESS = Source(
    "customeraddress",
    ("customer_id", "address_id"),
    {"customer_id": "bigint", "address_id": "bigint", "address_type": "string"},
)

PRODUCT = Source(
    "product",
    ("product_id",),
    {
        "product_id": "bigint",
        "product_name": "string",
        "product_number": "string",
        "color": "string",
        "standard_cost": MONEY,
        "list_price": MONEY,
        "product_size": "string",
        "weight": "decimal(8,2)",
        "product_category_id": "bigint",
        "product_model_id": "bigint",
        "sell_start_date": TIMESTAMP,
        "sell_end_date": TIMESTAMP,
        "discontinued_date": TIMESTAMP,
        "thumbnail_photo": "binary",
        "thumbnail_photo_file_name": "string",
    },
    aliases={"name": "product_name", "size": "product_size"},
)

PRODUCT_CATEGORY = Source(
    "productcategory",
    ("product_category_id",),
    {
        "product_category_id": "bigint",
        "parent_category_id": "bigint",
        "category_name": "string",
    },
    aliases={"name": "category_name"},
)

PRODUCT_DESCRIPTION = Source(
    "productdescription",
    ("product_description_id",),
    {"product_description_id": "bigint", "description": "string"},
)

PRODUCT_MODEL = Source(
    "productmodel",
    ("product_model_id",),
    {
        "product_model_id": "bigint",
        "model_name": "string",
        "catalog_description": "string",
    },
    aliases={"name": "model_name"},
)

ORDER_LINE = Source(
    "salesorderdetail",
    ("sales_order_detail_id",),
    {
        "sales_order_id": "bigint",
        "sales_order_detail_id": "bigint",
        "order_qty": "smallint",
        "product_id": "bigint",
        "unit_price": MONEY,
        "unit_price_discount": "decimal(5,4)",
        "line_total": "decimal(38,6)",
    },
    full_copies=False,
)

ORDER_HEADER = Source(
    "salesorderheader",
    ("sales_order_id",),
    {
        "sales_order_id": "bigint",
        "revision_number": "smallint",
        "order_date": TIMESTAMP,
        "due_date": TIMESTAMP,
        "ship_date": TIMESTAMP,
        "order_status": "tinyint",
        "online_order_flag": "boolean",
        "sales_order_number": "string",
        "purchase_order_number": "string",
        "account_number": "string",
        "customer_id": "bigint",
        "ship_to_address_id": "bigint",
        "bill_to_address_id": "bigint",
        "ship_method": "string",
        "credit_card_approval_code": "string",
        "sub_total": MONEY,
        "tax_amt": MONEY,
        "freight": MONEY,
        "total_due": MONEY,
        "order_comment": "string",
    },
    full_copies=False,
    aliases={"status": "order_status", "comment": "order_comment"},
)

# The largest tables come first so they do not become stragglers when jobs process tables in parallel.
SOURCES = (
    ORDER_LINE,
    ORDER_HEADER,
    ADDRESS,
    CUSTOMER,
    CUSTOMER_ADDRESS,
    PRODUCT,
    PRODUCT_CATEGORY,
    PRODUCT_DESCRIPTION,
    PRODUCT_MODEL,
)
# Categories and descriptions are ingested and validated, but have no bronze view or history table.
MODELLED_SOURCES = tuple(
    source
    for source in SOURCES
    if source not in (PRODUCT_CATEGORY, PRODUCT_DESCRIPTION)
)

# Target schemas for the two feeds that arrive as text.
ORDER_EXPORT_SCHEMA = (
    "sales_order_id bigint, revision_number int, order_date date, order_status tinyint, "
    f"online_order_flag boolean, customer_id bigint, total_due {MONEY}, modified_date {TIMESTAMP}"
)
LINE_CSV_SCHEMA = (
    "sales_order_id bigint, sales_order_detail_id bigint, order_qty int, product_id bigint, "
    f"unit_price {MONEY}, note string, modified_date {TIMESTAMP}"
)
