"""The retail warehouse's column rules, shared by the bootstrap and the incremental paths.

Each rule maps a raw-layout row (source columns plus the columns the raw loads add) to a silver,
dimension or fact row.  Using the same rule on both paths keeps a table built from scratch equal
to one kept current from its change feed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.columns import (
    assemble_timestamp,
    attribute_hash,
    date_parts,
    date_to_timestamp,
    hash_pii,
)
from tidemark.operators.relational import validity
from tidemark.sources import schemas


def c(name: str) -> Column:
    return F.col(name)


def silver_customer_columns() -> dict[str, Column]:
    """Silver customer columns (without the tombstone) from a raw customer row."""
    return {
        "customer_id": c("c_customer_sk"),
        "customer_ext_id": c("c_customer_id"),
        "first_name": c("c_first_name"),
        "email_address_hash": hash_pii("c_email_address"),
        "last_name": c("c_last_name"),
        "preferred_cust_flag": c("c_preferred_cust_flag"),
        "birth_day": c("c_birth_day"),
        "birth_month": c("c_birth_month"),
        "birth_year": c("c_birth_year"),
        "created_date": c("c_created_date"),
        # Hash of the descriptive attributes; the raw e-mail, not its hash, on every path.
        "attribute_hash": attribute_hash(
            "c_first_name",
            "c_last_name",
            "c_email_address",
            "c_preferred_cust_flag",
            "c_birth_day",
            "c_birth_month",
            "c_birth_year",
            "c_created_date",
        ),
    }


def silver_store_columns() -> dict[str, Column]:
    """Silver store columns (without the tombstone) from a raw store row."""
    return {
        "store_id": c("s_store_sk"),
        "store_ext_id": c("s_store_id"),
        "store_name": c("s_store_name"),
        "store_company_name": c("s_company_name"),
        "store_city": c("s_city"),
        "store_county": c("s_county"),
        "store_state": c("s_state"),
        "store_zip": c("s_zip"),
        "store_country": c("s_country"),
        "add_date": c("s_rec_start_date"),
        "discontinued_date": c("s_rec_end_date"),
        "attribute_hash": attribute_hash(
            "s_store_id",
            "s_store_name",
            "s_company_name",
            "s_city",
            "s_county",
            "s_state",
            "s_zip",
            "s_country",
            "s_rec_start_date",
            "s_rec_end_date",
        ),
    }


def silver_item_columns() -> dict[str, Column]:
    """Silver item columns (without the tombstone) from a raw item row."""
    return {
        "item_id": c("i_item_sk"),
        "item_ext_id": c("i_item_id"),
        "product_name": c("i_product_name"),
        "category": c("i_category"),
        "brand": c("i_brand"),
        "color": c("i_color"),
        "size": c("i_size"),
        "add_date": c("i_rec_start_date"),
        "discontinued_date": c("i_rec_end_date"),
    }


def silver_sales_columns() -> dict[str, Column]:
    """Silver sales columns (without the tombstone) from a raw sales row."""
    return {
        "ticket_number": c("ss_ticket_number"),
        "customer_id": c("ss_customer_sk"),
        "store_id": c("ss_store_sk"),
        "item_id": c("ss_item_sk"),
        "quantity": c("ss_quantity"),
        "sales_price": c("ss_sales_price"),
        "ext_sales_price": c("ss_ext_sales_price"),
        "coupon_amt": c("ss_coupon_amt"),
        "paid_amount": c("ss_net_paid"),
        "ss_sold_date": c("ss_sold_date"),
        "sold_at": assemble_timestamp("ss_sold_date", "ss_sold_time"),
    }


def valid_sale() -> Column:
    """A sale line is valid with customer, item and sales price present and quantity > 0."""
    return validity(["ss_customer_sk", "ss_item_sk", "ss_sales_price"], ["ss_quantity"])


# Columns whose change opens a new version of the type 2 dimensions (NULL equals NULL).
CUSTOMER_COMPARE = (
    "customer_ext_id",
    "first_name",
    "last_name",
    "email_address_hash",
    "preferred_cust_flag",
    "birth_day",
    "birth_month",
    "birth_year",
    "created_date",
)
STORE_COMPARE = (
    "store_ext_id",
    "store_name",
    "store_company_name",
    "store_city",
    "store_county",
    "store_state",
    "store_zip",
    "store_country",
    "add_date",
    "discontinued_date",
)

CUSTOMER_KEY = ("customer_id",)
STORE_KEY = ("store_id",)
ITEM_KEY = ("item_id",)
SALE_KEY = ("ticket_number", "item_id")

# Raw keys of the four change feeds.
FEED_KEYS = {
    "customer_changes": ("c_customer_sk",),
    "store_changes": ("s_store_sk",),
    "item_changes": ("i_item_sk",),
    "store_sales_changes": ("ss_ticket_number", "ss_item_sk"),
}

# What the silver rules read of a customer and a sales change, beside its action.
CUSTOMER_INPUTS = (
    "c_customer_sk",
    "c_customer_id",
    "c_first_name",
    "c_last_name",
    "c_email_address",
    "c_preferred_cust_flag",
    "c_birth_day",
    "c_birth_month",
    "c_birth_year",
    "c_created_date",
)
SALES_INPUTS = (
    "ss_ticket_number",
    "ss_customer_sk",
    "ss_store_sk",
    "ss_item_sk",
    "ss_quantity",
    "ss_sales_price",
    "ss_ext_sales_price",
    "ss_coupon_amt",
    "ss_net_paid",
    "ss_sold_date",
    "ss_sold_time",
)
FEED_INPUTS = {"customer_changes": CUSTOMER_INPUTS, "store_sales_changes": SALES_INPUTS}


def fact_columns_from_silver() -> dict[str, Column]:
    """Fact columns from a silver sales row: copied values plus calendar parts of the sale time."""
    cols = {name: c(name) for name in schemas.column_names(schemas.FACT_STORE_SALES)[:10]}
    cols.update(date_parts("sold_at"))
    return cols


def dim_version_columns(from_date: str) -> dict[str, Column]:
    """Seed columns of a type 2 version: open from midnight of a date (NULL means since always)."""
    return {
        "from_dt": date_to_timestamp(from_date),
        "to_dt": F.lit(None).cast("timestamp_ntz"),
        "current_flag": F.lit(True),
    }
