"""Declared schemas of the source tables, the change feeds and the twelve warehouse tables.

Every column is nullable; keys are enforced by the jobs, not by the schema.  The warehouse
tables are the raw (bronze), staging (silver) and data (gold) layers of a retail star schema.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Source tables as the operational system delivers them.
CUSTOMER_SRC = (
    "c_customer_sk BIGINT, c_customer_id STRING, c_current_cdemo_sk BIGINT, c_current_hdemo_sk BIGINT, "
    "c_current_addr_sk BIGINT, c_first_shipto_date_sk BIGINT, c_first_sales_date_sk BIGINT, "
    "c_salutation STRING, c_first_name STRING, c_last_name STRING, c_preferred_cust_flag STRING, "
    "c_birth_day BIGINT, c_birth_month BIGINT, c_birth_year BIGINT, c_birth_country STRING, "
    "c_login STRING, c_email_address STRING, c_last_review_date STRING"
)
ITEM_SRC = (
    "i_item_sk BIGINT, i_item_id STRING, i_rec_start_date DATE, i_rec_end_date DATE, i_item_desc STRING, "
    "i_current_price DECIMAL(7,2), i_wholesale_cost DECIMAL(7,2), i_brand_id BIGINT, i_brand STRING, "
    "i_class_id BIGINT, i_class STRING, i_category_id BIGINT, i_category STRING, i_manufact_id BIGINT, "
    "i_manufact STRING, i_size STRING, i_formulation STRING, i_color STRING, i_units STRING, "
    "i_container STRING, i_manager_id BIGINT, i_product_name STRING"
)
STORE_SRC = (
    "s_store_sk BIGINT, s_store_id STRING, s_rec_start_date DATE, s_rec_end_date DATE, "
    "s_closed_date_sk BIGINT, s_store_name STRING, s_number_employees BIGINT, s_floor_space BIGINT, "
    "s_hours STRING, s_manager STRING, s_market_id BIGINT, s_geography_class STRING, "
    "s_market_desc STRING, s_market_manager STRING, s_division_id BIGINT, s_division_name STRING, "
    "s_company_id BIGINT, s_company_name STRING, s_street_number STRING, s_street_name STRING, "
    "s_street_type STRING, s_suite_number STRING, s_city STRING, s_county STRING, s_state STRING, "
    "s_zip STRING, s_country STRING, s_gmt_offset DECIMAL(5,2), s_tax_precentage DECIMAL(5,2)"
)
STORE_SALES_SRC = (
    "ss_sold_date_sk BIGINT, ss_sold_time_sk BIGINT, ss_item_sk BIGINT, ss_customer_sk BIGINT, "
    "ss_cdemo_sk BIGINT, ss_hdemo_sk BIGINT, ss_addr_sk BIGINT, ss_store_sk BIGINT, ss_promo_sk BIGINT, "
    "ss_ticket_number BIGINT, ss_quantity BIGINT, ss_wholesale_cost DECIMAL(7,2), "
    "ss_list_price DECIMAL(7,2), ss_sales_price DECIMAL(7,2), ss_ext_discount_amt DECIMAL(7,2), "
    "ss_ext_sales_price DECIMAL(7,2), ss_ext_wholesale_cost DECIMAL(7,2), ss_ext_list_price DECIMAL(7,2), "
    "ss_ext_tax DECIMAL(7,2), ss_coupon_amt DECIMAL(7,2), ss_net_paid DECIMAL(7,2), "
    "ss_net_paid_inc_tax DECIMAL(7,2), ss_net_profit DECIMAL(7,2)"
)
DATE_DIM = (
    "d_date_sk BIGINT, d_date_id STRING, d_date DATE, d_month_seq BIGINT, d_week_seq BIGINT, "
    "d_year BIGINT, d_dow BIGINT, d_moy BIGINT, d_dom BIGINT, d_qoy BIGINT, d_day_name STRING, "
    "d_quarter_name STRING, d_holiday STRING, d_weekend STRING"
)
TIME_DIM = (
    "t_time_sk BIGINT, t_time_id STRING, t_time BIGINT, t_hour INT, t_minute INT, t_second INT, "
    "t_am_pm STRING, t_shift STRING, t_meal_time STRING"
)
TASK_HISTORY = (
    "query_id STRING, name STRING, database_name STRING, schema_name STRING, state STRING, "
    "error_code STRING, error_message STRING, scheduled_time TIMESTAMP_NTZ, "
    "query_start_time TIMESTAMP_NTZ, completed_time TIMESTAMP_NTZ, run_id BIGINT, attempt_number INT"
)

# Raw (bronze) tables: the source columns plus the columns the loads add.
RAW_CUSTOMER = CUSTOMER_SRC + ", c_created_date DATE"
RAW_ITEM = ITEM_SRC
RAW_STORE = STORE_SRC + ", closed_date DATE"
RAW_STORE_SALES = STORE_SALES_SRC + ", ss_sold_date DATE, ss_sold_time STRING"

# Change-feed metadata appended to a raw row image.
CHANGE_METADATA = "_action STRING, _is_update BOOLEAN, _seq BIGINT, _commit_ts TIMESTAMP_NTZ"
CUSTOMER_CHANGES = RAW_CUSTOMER + ", " + CHANGE_METADATA
ITEM_CHANGES = RAW_ITEM + ", " + CHANGE_METADATA
STORE_CHANGES = RAW_STORE + ", " + CHANGE_METADATA
STORE_SALES_CHANGES = RAW_STORE_SALES + ", " + CHANGE_METADATA

# Staging (silver) tables.
SILVER_CUSTOMER = (
    "customer_id BIGINT, customer_ext_id STRING, first_name STRING, email_address_hash STRING, "
    "last_name STRING, preferred_cust_flag STRING, birth_day BIGINT, birth_month BIGINT, "
    "birth_year BIGINT, created_date DATE, is_deleted BOOLEAN, attribute_hash STRING"
)
SILVER_ITEM = (
    "item_id BIGINT, item_ext_id STRING, product_name STRING, category STRING, brand STRING, "
    "color STRING, size STRING, add_date DATE, discontinued_date DATE, is_deleted BOOLEAN"
)
SILVER_STORE = (
    "store_id BIGINT, store_ext_id STRING, store_name STRING, store_company_name STRING, "
    "store_city STRING, store_county STRING, store_state STRING, store_zip STRING, store_country STRING, "
    "add_date DATE, discontinued_date DATE, is_deleted BOOLEAN, attribute_hash STRING"
)
SILVER_STORE_SALES = (
    "ticket_number BIGINT, customer_id BIGINT, store_id BIGINT, item_id BIGINT, quantity BIGINT, "
    "sales_price DECIMAL(7,2), ext_sales_price DECIMAL(7,2), coupon_amt DECIMAL(7,2), "
    "paid_amount DECIMAL(7,2), ss_sold_date DATE, sold_at TIMESTAMP_NTZ, is_deleted BOOLEAN"
)

# Data (gold) tables.
DIM_CUSTOMER = (
    "customer_id BIGINT, customer_ext_id STRING, first_name STRING, last_name STRING, "
    "email_address_hash STRING, preferred_cust_flag STRING, birth_day BIGINT, birth_month BIGINT, "
    "birth_year BIGINT, created_date DATE, from_dt TIMESTAMP_NTZ, to_dt TIMESTAMP_NTZ, "
    "current_flag BOOLEAN, attribute_hash STRING"
)
DIM_ITEM = (
    "item_id BIGINT, item_ext_id STRING, product_name STRING, category STRING, brand STRING, "
    "color STRING, size STRING, add_date DATE, discontinued_date DATE"
)
DIM_STORE = (
    "store_id BIGINT, store_ext_id STRING, store_name STRING, store_company_name STRING, "
    "store_city STRING, store_county STRING, store_state STRING, store_zip STRING, store_country STRING, "
    "add_date DATE, discontinued_date DATE, from_dt TIMESTAMP_NTZ, to_dt TIMESTAMP_NTZ, "
    "current_flag BOOLEAN, attribute_hash STRING"
)
FACT_STORE_SALES = (
    "ticket_number BIGINT, customer_id BIGINT, item_id BIGINT, store_id BIGINT, quantity BIGINT, "
    "sales_price DECIMAL(7,2), ext_sales_price DECIMAL(7,2), coupon_amt DECIMAL(7,2), "
    "paid_amount DECIMAL(7,2), sold_at TIMESTAMP_NTZ, sale_year INT, sale_month INT, sale_day INT, "
    "sale_hour INT, sale_minute INT"
)

# Run log of the refresh, one row per task and tick.
RUN_LOG = (
    "name STRING, state STRING, scheduled_time TIMESTAMP_NTZ, batch_id BIGINT, row_count BIGINT"
)

# The twelve warehouse tables in layer order: (layer, table name, DDL).
WAREHOUSE_TABLES = (
    ("bronze", "customer", RAW_CUSTOMER),
    ("bronze", "store_sales", RAW_STORE_SALES),
    ("bronze", "item", RAW_ITEM),
    ("bronze", "store", RAW_STORE),
    ("silver", "customer", SILVER_CUSTOMER),
    ("silver", "store_sales", SILVER_STORE_SALES),
    ("silver", "item", SILVER_ITEM),
    ("silver", "store", SILVER_STORE),
    ("gold", "dim_customer", DIM_CUSTOMER),
    ("gold", "dim_item", DIM_ITEM),
    ("gold", "dim_store", DIM_STORE),
    ("gold", "fact_store_sales", FACT_STORE_SALES),
)

FEED_SCHEMAS = {
    "customer_changes": CUSTOMER_CHANGES,
    "item_changes": ITEM_CHANGES,
    "store_changes": STORE_CHANGES,
    "store_sales_changes": STORE_SALES_CHANGES,
}


def struct_type(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)


def columns(ddl: str) -> list[tuple[str, str]]:
    """Split a DDL column list into (name, type) pairs without a Spark session."""
    out, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        elif ch == "," and depth == 0:
            name, typ = ddl[start:i].strip().split(" ", 1)
            out.append((name, typ.strip()))
            start = i + 1
    return out


def column_names(ddl: str) -> list[str]:
    return [name for name, _ in columns(ddl)]
