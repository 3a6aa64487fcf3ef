"""Data quality rules for each layer, keyed by table name."""

from __future__ import annotations

from functools import partial

from lakelayers.operators.quality import UNIQUE, ForeignKey, QualityRules
from lakelayers.plans.segments import SEGMENTS
from lakelayers.plans.source_tables import LOADED_AT
from lakelayers.sources.landing import INGEST_DATE

# Raw keys only need to be unique within a load, since updates repeat the key in later loads.
_landing_rules = partial(QualityRules, unique_within=[INGEST_DATE])

SOURCE_RULES = {
    "raw_address": _landing_rules("address_id", ["city", "country_region"]),
    "raw_customer": _landing_rules("customer_id", ["email_address"]),
    "raw_customeraddress": _landing_rules(
        None, ["customer_id", "address_id", "address_type"]
    ),
    "raw_product": _landing_rules(
        "product_id", ["product_name", "standard_cost", "list_price"]
    ),
    "raw_productcategory": _landing_rules("product_category_id", ["category_name"]),
    "raw_productdescription": _landing_rules("product_description_id"),
    "raw_productmodel": _landing_rules("product_model_id", ["model_name"]),
    "raw_salesorderdetail": _landing_rules(
        "sales_order_detail_id", ["sales_order_id", "product_id", "order_qty"]
    ),
    "raw_salesorderheader": _landing_rules(
        "sales_order_id", ["customer_id", "order_date", "total_due"]
    ),
}

BRONZE_RULES = {
    "bronze_address": QualityRules("address_id", [LOADED_AT]),
    "bronze_customer": QualityRules("customer_id", ["email_address", LOADED_AT]),
    "bronze_customeraddress": QualityRules(
        None, ["customer_id", "address_id", LOADED_AT]
    ),
    "bronze_product": QualityRules("product_id", ["product_name", LOADED_AT]),
    "bronze_productmodel": QualityRules("product_model_id", [LOADED_AT]),
    "bronze_salesorderdetail": QualityRules(
        "sales_order_detail_id", ["sales_order_id", LOADED_AT]
    ),
    "bronze_salesorderheader": QualityRules(
        "sales_order_id", ["customer_id", "order_date", LOADED_AT]
    ),
}

SILVER_RULES = {
    "silver_customer": QualityRules(
        "customer_id", ["email_address", "full_name", "modified_date"]
    ),
    "silver_product": QualityRules(
        "product_id", ["product_name", "standard_cost", "list_price", "sell_start_date"]
    ),
    "silver_salesorder": QualityRules(
        "sales_order_detail_id",
        [
            "sales_order_id",
            "customer_id",
            "order_date",
            "product_id",
            "order_qty",
            "unit_price",
            "line_total",
            "total_due",
        ],
    ),
}

GOLD_RULES = {
    "gold_sales_summary": QualityRules(
        "order_month",
        [
            "order_year",
            "order_month_num",
            "total_orders",
            "unique_customers",
            "total_units_sold",
            "total_revenue",
        ],
    ),
    "gold_customer_lifetime_value": QualityRules(
        "customer_id",
        ["full_name", "order_count", "total_revenue", "customer_segment"],
        accepted_values={"customer_segment": SEGMENTS},
    ),
    "gold_product_performance": QualityRules("product_id", ["product_name"]),
}

MART_RULES = {
    "dim_customer": QualityRules("customer_sk", ["customer_id", "address_id"]),
    "dim_product": QualityRules("product_sk", ["product_name", "sell_start_date"]),
    "fact_sales": QualityRules(
        "sales_order_detail_id",
        [
            "sales_order_id",
            "order_qty",
            "product_id",
            "unit_price",
            "line_total",
            "product_name",
            "product_number",
            "standard_cost",
            "list_price",
            "sell_start_date",
            "order_date",
            "customer_id",
            "sub_total",
            "tax_amt",
            "freight",
            "total_due",
        ],
    ),
}

ALL_RULES = {**SOURCE_RULES, **BRONZE_RULES, **SILVER_RULES, **GOLD_RULES, **MART_RULES}

MANDATORY_HEADER_COLUMNS = ("sales_order_id", "customer_id", "order_date", "total_due")

# Valid codes documented by the source system, keyed by raw table and column.
ACCEPTED_CODES = {
    "raw_salesorderheader": {
        "order_status": (1, 2, 3, 4, 5, 6),
        "ship_method": ("Road", "Parcel", "Air", "Pickup"),
    },
    "raw_customeraddress": {"address_type": ("Billing", "Shipping")},
}

FOREIGN_KEYS = (
    ForeignKey("raw_salesorderdetail", "sales_order_id", "raw_salesorderheader"),
    ForeignKey("raw_salesorderdetail", "product_id", "raw_product"),
    ForeignKey("raw_salesorderheader", "customer_id", "raw_customer"),
    ForeignKey("raw_salesorderheader", "ship_to_address_id", "raw_address"),
    ForeignKey("raw_salesorderheader", "bill_to_address_id", "raw_address"),
    ForeignKey("raw_customeraddress", "customer_id", "raw_customer"),
    ForeignKey("raw_customeraddress", "address_id", "raw_address"),
    ForeignKey("raw_product", "product_model_id", "raw_productmodel"),
    ForeignKey("raw_product", "product_category_id", "raw_productcategory"),
)

# fact_sales keeps every line version, so any changed line fails uniqueness. The failure is reported but non-blocking.
TOLERATED_FAILURES = {("fact_sales", "sales_order_detail_id", UNIQUE)}
