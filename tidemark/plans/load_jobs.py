"""Bootstrap jobs: each reads a source folder, writes its tables under a fresh run folder in the
shared checkpoint root, and returns a scan of what it wrote."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import bootstrap
from tidemark.plans.warehouse import Sources, Warehouse
from tidemark.sources.tables import new_run_folder

log = logging.getLogger(__name__)


def _setup(spark: SparkSession, source_dir: str, job: str) -> tuple[Sources, Warehouse]:
    return Sources(spark, source_dir), Warehouse(spark, new_run_folder(spark, job))


def build_sampled_warehouse(
    spark: SparkSession,
    source_dir: str,
    customer_percent: float = 3,
    customer_seed: int = 25,
    sales_percent: float = 1,
) -> tuple[Warehouse, dict]:
    """Run the whole bootstrap, write all twelve tables and their row counts."""
    src, wh = _setup(spark, source_dir, "bootstrap")
    tables = bootstrap.build_warehouse(src, wh, customer_percent, customer_seed, sales_percent)
    counts = bootstrap.warehouse_counts(tables)
    counts.write.mode("overwrite").parquet(f"{wh.root}/_row_counts")
    for row in spark.read.parquet(f"{wh.root}/_row_counts").collect():
        log.info("%s.%s: %s rows", row["layer"], row["table_name"], row["row_count"])
    return wh, tables


def bootstrap_warehouse(spark: SparkSession, source_dir: str, customer_percent: float = 3, customer_seed: int = 25, sales_percent: float = 1) -> DataFrame:
    """Build the sampled warehouse and return its sales fact."""
    _, tables = build_sampled_warehouse(spark, source_dir, customer_percent, customer_seed, sales_percent)
    return tables[("gold", "fact_store_sales")]


def layer_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of all twelve tables after a bootstrap with every cohort sale kept."""
    wh, _ = build_sampled_warehouse(spark, source_dir, 3, 25, 100)
    return spark.read.parquet(f"{wh.root}/_row_counts").select("layer", "table_name", "row_count")


def load_bronze_customer(spark: SparkSession, source_dir: str, percent: float = 3, seed: int = 25) -> DataFrame:
    src, wh = _setup(spark, source_dir, "bronze-customer")
    return wh.write("bronze", "customer", bootstrap.bronze_customer(src.customer(), src.date_dim(), percent, seed))


def _bronze_sales(spark: SparkSession, source_dir: str, seed: int | None) -> DataFrame:
    src, wh = _setup(spark, source_dir, "bronze-store-sales")
    cohort = wh.write("bronze", "customer", bootstrap.bronze_customer(src.customer(), src.date_dim(), 3, 25))
    sales = bootstrap.bronze_store_sales(
        src.store_sales(), cohort, src.date_dim(), src.time_dim(), 1, seed, cohort_percent=3, cohort_seed=25
    )
    return wh.write("bronze", "store_sales", sales)


def load_bronze_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cohort's sales with a 1% random (Bernoulli) sample."""
    return _bronze_sales(spark, source_dir, None)


def load_bronze_store_sales_seeded(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cohort's sales with a repeatable 1% sample by ticket and item hash, seed 25."""
    return _bronze_sales(spark, source_dir, 25)


def load_bronze_item(spark: SparkSession, source_dir: str) -> DataFrame:
    src, wh = _setup(spark, source_dir, "bronze-item")
    return wh.write("bronze", "item", bootstrap.bronze_item(src.item()))


def load_bronze_store(spark: SparkSession, source_dir: str) -> DataFrame:
    src, wh = _setup(spark, source_dir, "bronze-store")
    return wh.write("bronze", "store", bootstrap.bronze_store(src.store(), src.date_dim()))


def load_silver_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    src, wh = _setup(spark, source_dir, "silver-customer")
    raw = bootstrap.with_created_date(src.customer(), src.date_dim())
    return wh.write("silver", "customer", bootstrap.silver_customer(raw))


def load_silver_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    src, wh = _setup(spark, source_dir, "silver-store-sales")
    raw = bootstrap.with_sold_date_time(src.store_sales(), src.date_dim(), src.time_dim())
    return wh.write("silver", "store_sales", bootstrap.silver_store_sales(raw))


def load_silver_item(spark: SparkSession, source_dir: str) -> DataFrame:
    src, wh = _setup(spark, source_dir, "silver-item")
    return wh.write("silver", "item", bootstrap.silver_item(src.item()))


def load_silver_store(spark: SparkSession, source_dir: str) -> DataFrame:
    src, wh = _setup(spark, source_dir, "silver-store")
    return wh.write("silver", "store", bootstrap.silver_store(src.store()))


def load_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    src, wh = _setup(spark, source_dir, "dim-customer")
    silver = wh.write("silver", "customer", bootstrap.silver_customer(bootstrap.with_created_date(src.customer(), src.date_dim())))
    return wh.write("gold", "dim_customer", bootstrap.dim_customer(silver))


def load_dim_item(spark: SparkSession, source_dir: str) -> DataFrame:
    src, wh = _setup(spark, source_dir, "dim-item")
    silver = wh.write("silver", "item", bootstrap.silver_item(src.item()))
    return wh.write("gold", "dim_item", bootstrap.dim_item(silver))


def load_dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    src, wh = _setup(spark, source_dir, "dim-store")
    silver = wh.write("silver", "store", bootstrap.silver_store(src.store()))
    return wh.write("gold", "dim_store", bootstrap.dim_store(silver))


def load_fact_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full silver and gold start state; returns the fact."""
    src, wh = _setup(spark, source_dir, "fact-store-sales")
    return bootstrap.build_start_state(src, wh)[("gold", "fact_store_sales")]


def report_orphan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales lines the initial fact drops, with the missing keys flagged."""
    src, wh = _setup(spark, source_dir, "orphan-sales")
    t = bootstrap.build_start_state(src, wh)
    orphans = bootstrap.orphan_sales(
        t[("silver", "store_sales")], t[("gold", "dim_customer")], t[("gold", "dim_item")], t[("gold", "dim_store")]
    )
    orphans.write.mode("overwrite").parquet(f"{wh.root}/reports/orphan_sales")
    return spark.read.parquet(f"{wh.root}/reports/orphan_sales")


# Reference SQL (DuckDB, source tables as views under their names) for the bootstrap jobs.

_SAMPLED_CUSTOMER_KEYS = (
    "SELECT c_customer_sk FROM customer_src WHERE c_customer_sk IS NOT NULL "
    "AND ('0x' || substr(md5('25:' || CAST(c_customer_sk AS VARCHAR)), 1, 8))::UBIGINT % 10000 < 300"
)

_RAW_SALES = """
SELECT s.*, d.d_date AS ss_sold_date,
       CAST(t.t_hour AS VARCHAR) || ':' || CAST(t.t_minute AS VARCHAR) || ':' || CAST(t.t_second AS VARCHAR) AS ss_sold_time
FROM store_sales_src s
LEFT JOIN date_dim d ON s.ss_sold_date_sk = d.d_date_sk
LEFT JOIN time_dim t ON s.ss_sold_time_sk = t.t_time_sk
"""

_SILVER_CUSTOMER = """
SELECT c.c_customer_sk AS customer_id, c.c_customer_id AS customer_ext_id, c.c_first_name AS first_name,
       md5(c.c_email_address) AS email_address_hash, c.c_last_name AS last_name,
       c.c_preferred_cust_flag AS preferred_cust_flag, c.c_birth_day AS birth_day, c.c_birth_month AS birth_month,
       c.c_birth_year AS birth_year, d.d_date AS created_date, false AS is_deleted,
       md5(coalesce(c.c_first_name, '') || coalesce(c.c_last_name, '') || coalesce(c.c_email_address, '')
           || coalesce(c.c_preferred_cust_flag, '') || coalesce(CAST(c.c_birth_day AS VARCHAR), '')
           || coalesce(CAST(c.c_birth_month AS VARCHAR), '') || coalesce(CAST(c.c_birth_year AS VARCHAR), '')
           || coalesce(CAST(d.d_date AS VARCHAR), '')) AS attribute_hash
FROM customer_src c LEFT JOIN date_dim d ON c.c_first_sales_date_sk = d.d_date_sk
WHERE c.c_customer_sk IS NOT NULL
"""

_SILVER_SALES = f"""
SELECT ss_ticket_number AS ticket_number, ss_customer_sk AS customer_id, ss_store_sk AS store_id,
       ss_item_sk AS item_id, ss_quantity AS quantity, ss_sales_price AS sales_price,
       ss_ext_sales_price AS ext_sales_price, ss_coupon_amt AS coupon_amt, ss_net_paid AS paid_amount,
       ss_sold_date, CAST(CAST(ss_sold_date AS VARCHAR) || ' ' || ss_sold_time AS TIMESTAMP) AS sold_at,
       false AS is_deleted
FROM ({_RAW_SALES}) r
WHERE ss_customer_sk IS NOT NULL AND ss_item_sk IS NOT NULL AND ss_sales_price IS NOT NULL AND ss_quantity > 0
"""

_SILVER_ITEM = """
SELECT i_item_sk AS item_id, i_item_id AS item_ext_id, i_product_name AS product_name, i_category AS category,
       i_brand AS brand, i_color AS color, i_size AS size, i_rec_start_date AS add_date,
       i_rec_end_date AS discontinued_date, false AS is_deleted
FROM item_src WHERE i_item_sk IS NOT NULL
"""

_SILVER_STORE = """
SELECT s_store_sk AS store_id, s_store_id AS store_ext_id, s_store_name AS store_name,
       s_company_name AS store_company_name, s_city AS store_city, s_county AS store_county, s_state AS store_state,
       s_zip AS store_zip, s_country AS store_country, s_rec_start_date AS add_date,
       s_rec_end_date AS discontinued_date, false AS is_deleted,
       md5(coalesce(s_store_id, '') || coalesce(s_store_name, '') || coalesce(s_company_name, '')
           || coalesce(s_city, '') || coalesce(s_county, '') || coalesce(s_state, '') || coalesce(s_zip, '')
           || coalesce(s_country, '') || coalesce(CAST(s_rec_start_date AS VARCHAR), '')
           || coalesce(CAST(s_rec_end_date AS VARCHAR), '')) AS attribute_hash
FROM store_src WHERE s_store_sk IS NOT NULL
"""

_FACT_COLUMNS = """ticket_number, customer_id, item_id, store_id, quantity, sales_price, ext_sales_price, coupon_amt,
       paid_amount, sold_at, CAST(year(sold_at) AS INTEGER) AS sale_year, CAST(month(sold_at) AS INTEGER) AS sale_month,
       CAST(day(sold_at) AS INTEGER) AS sale_day, CAST(hour(sold_at) AS INTEGER) AS sale_hour,
       CAST(minute(sold_at) AS INTEGER) AS sale_minute"""

_KNOWN_KEYS = """customer_id IN (SELECT c_customer_sk FROM customer_src WHERE c_customer_sk IS NOT NULL)
  AND item_id IN (SELECT i_item_sk FROM item_src WHERE i_item_sk IS NOT NULL)
  AND store_id IN (SELECT s_store_sk FROM store_src WHERE s_store_sk IS NOT NULL)"""

BRONZE_CUSTOMER_SQL = f"""
SELECT c.*, d.d_date AS c_created_date
FROM customer_src c LEFT JOIN date_dim d ON c.c_first_sales_date_sk = d.d_date_sk
WHERE c.c_customer_sk IN ({_SAMPLED_CUSTOMER_KEYS})
"""

BRONZE_STORE_SALES_SEEDED_SQL = f"""
SELECT * FROM ({_RAW_SALES}) r
WHERE ss_customer_sk IN ({_SAMPLED_CUSTOMER_KEYS})
  AND ('0x' || substr(md5('25:' || coalesce(CAST(ss_ticket_number AS VARCHAR), '') || ':'
                           || coalesce(CAST(ss_item_sk AS VARCHAR), '')), 1, 8))::UBIGINT % 10000 < 100
"""

BRONZE_ITEM_SQL = "SELECT * FROM item_src"

BRONZE_STORE_SQL = """
SELECT s.*, d.d_date AS closed_date FROM store_src s LEFT JOIN date_dim d ON s.s_closed_date_sk = d.d_date_sk
"""

SILVER_CUSTOMER_SQL = _SILVER_CUSTOMER
SILVER_STORE_SALES_SQL = _SILVER_SALES
SILVER_ITEM_SQL = _SILVER_ITEM
SILVER_STORE_SQL = _SILVER_STORE

DIM_CUSTOMER_SQL = f"""
SELECT customer_id, customer_ext_id, first_name, last_name, email_address_hash, preferred_cust_flag, birth_day,
       birth_month, birth_year, created_date, CAST(created_date AS TIMESTAMP) AS from_dt,
       CAST(NULL AS TIMESTAMP) AS to_dt, true AS current_flag, attribute_hash
FROM ({_SILVER_CUSTOMER}) s
"""

DIM_ITEM_SQL = f"SELECT * EXCLUDE (is_deleted) FROM ({_SILVER_ITEM}) s"

DIM_STORE_SQL = f"""
SELECT store_id, store_ext_id, store_name, store_company_name, store_city, store_county, store_state, store_zip,
       store_country, add_date, discontinued_date, CAST(add_date AS TIMESTAMP) AS from_dt,
       CAST(NULL AS TIMESTAMP) AS to_dt, true AS current_flag, attribute_hash
FROM ({_SILVER_STORE}) s
"""

FACT_STORE_SALES_SQL = f"SELECT {_FACT_COLUMNS} FROM ({_SILVER_SALES}) s WHERE {_KNOWN_KEYS}"

ORPHAN_SALES_SQL = f"""
SELECT ticket_number, customer_id, item_id, store_id,
       NOT coalesce(customer_id IN (SELECT c_customer_sk FROM customer_src WHERE c_customer_sk IS NOT NULL), false) AS missing_customer,
       NOT coalesce(item_id IN (SELECT i_item_sk FROM item_src WHERE i_item_sk IS NOT NULL), false) AS missing_item,
       NOT coalesce(store_id IN (SELECT s_store_sk FROM store_src WHERE s_store_sk IS NOT NULL), false) AS missing_store
FROM ({_SILVER_SALES}) s
WHERE NOT coalesce({_KNOWN_KEYS.replace(chr(10), ' ')}, false)
"""

_COHORT_SALES = f"SELECT * FROM ({_SILVER_SALES}) s WHERE customer_id IN ({_SAMPLED_CUSTOMER_KEYS})"

LAYER_ROW_COUNTS_SQL = f"""
SELECT 'bronze' AS layer, 'customer' AS table_name, (SELECT count(*) FROM ({_SAMPLED_CUSTOMER_KEYS})) AS row_count
UNION ALL SELECT 'bronze', 'store_sales', (SELECT count(*) FROM store_sales_src WHERE ss_customer_sk IN ({_SAMPLED_CUSTOMER_KEYS}))
UNION ALL SELECT 'bronze', 'item', (SELECT count(*) FROM item_src)
UNION ALL SELECT 'bronze', 'store', (SELECT count(*) FROM store_src)
UNION ALL SELECT 'silver', 'customer', (SELECT count(*) FROM ({_SAMPLED_CUSTOMER_KEYS}))
UNION ALL SELECT 'silver', 'store_sales', (SELECT count(*) FROM ({_COHORT_SALES}))
UNION ALL SELECT 'silver', 'item', (SELECT count(*) FROM item_src WHERE i_item_sk IS NOT NULL)
UNION ALL SELECT 'silver', 'store', (SELECT count(*) FROM store_src WHERE s_store_sk IS NOT NULL)
UNION ALL SELECT 'gold', 'dim_customer', (SELECT count(*) FROM ({_SAMPLED_CUSTOMER_KEYS}))
UNION ALL SELECT 'gold', 'dim_item', (SELECT count(*) FROM item_src WHERE i_item_sk IS NOT NULL)
UNION ALL SELECT 'gold', 'dim_store', (SELECT count(*) FROM store_src WHERE s_store_sk IS NOT NULL)
UNION ALL SELECT 'gold', 'fact_store_sales', (SELECT count(*) FROM ({_COHORT_SALES}) c WHERE {_KNOWN_KEYS})
"""
