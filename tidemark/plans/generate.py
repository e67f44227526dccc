"""Generating test customers and sales in bulk and appending them to the raw tables.

Every generator is one distributed plan: new keys come from `spark.range` offset by the largest
existing key (a scalar subquery), columns are drawn by hashing a seed, a per-column tag and the
row's key, and parents (customer, item, store) are drawn by joining a drawn index to a dense
index of the parent keys.  Generated rows are written once before they are reused, so a lazy
re-evaluation can never see a new maximum key and allocate different keys.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import clock_text, concat_text, ts_literal, uniform_int, yyyymmdd
from tidemark.plans.bootstrap import with_created_date, with_sold_date_time
from tidemark.plans.warehouse import Sources
from tidemark.sources import schemas
from tidemark.sources.tables import append_rows, conform_schema, empty_table, materialize, new_run_folder

# Ranges (both ends included) of the drawn sales columns: column -> (low, high).
SALE_RANGES = {
    "ss_sold_date_sk": (10000, 99999),
    "ss_sold_time_sk": (10000, 99999),
    "ss_cdemo_sk": (1, 5000),
    "ss_hdemo_sk": (1, 5000),
    "ss_addr_sk": (1, 5000),
    "ss_promo_sk": (1, 5000),
    "ss_quantity": (1, 10),
    "ss_wholesale_cost": (1, 50),
    "ss_list_price": (1, 100),
    "ss_sales_price": (1, 100),
    "ss_ext_discount_amt": (0, 10),
    "ss_ext_sales_price": (1, 300),
    "ss_ext_wholesale_cost": (1, 50),
    "ss_ext_list_price": (1, 300),
    "ss_ext_tax": (0, 20),
    "ss_coupon_amt": (0, 10),
    "ss_net_paid": (1, 300),
    "ss_net_paid_inc_tax": (1, 320),
    "ss_net_profit": (1, 300),
}


def allocate_keys(existing: DataFrame, col: str, n: int, name: str | None = None) -> DataFrame:
    """n consecutive new keys m+1 .. m+n, m the largest non-NULL existing key (0 if none)."""
    base = existing.agg(F.coalesce(F.max(col), F.lit(0)).cast("bigint")).scalar()
    spark = existing.sparkSession
    return spark.range(1, n + 1).select((F.col("id") + base).cast("bigint").alias(name or col))


def index_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct non-NULL keys with a dense index 0..N-1, written once so the index is stable.

    The index is the per-partition row number plus the number of rows in earlier partitions;
    only one count per partition is combined, never the keys themselves.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct().checkpoint()
    numbered = keys.select(
        key,
        F.spark_partition_id().alias("__p"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("__r"),
    )
    per_partition = numbered.groupBy("__p").agg(F.count(F.lit(1)).alias("__n"))
    offsets = per_partition.select(
        "__p", (F.sum("__n").over(Window.orderBy("__p")) - F.col("__n")).alias("__off")
    )
    return numbered.join(offsets, "__p").select(key, (F.col("__off") + F.col("__r")).alias("__idx"))


def draw_parent(rows: DataFrame, row_key: str, parents: DataFrame, parent_key: str, out: str, seed: int, tag: str) -> DataFrame:
    """Give each row a uniformly drawn parent key: a hashed index joined to the parents' index."""
    indexed = index_keys(parents, parent_key)
    size = indexed.agg(F.count(F.lit(1))).scalar()
    drawn = rows.withColumn("__idx", F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), F.col(row_key)), size))
    return drawn.join(indexed.select("__idx", F.col(parent_key).alias(out)), "__idx").drop("__idx")


def generate_customers(existing: DataFrame, n: int, created: dt.date) -> DataFrame:
    """n new customers in raw layout with generated names, keys after the largest existing one."""
    keys = allocate_keys(existing, "c_customer_sk", n)
    rows = keys.select(
        "c_customer_sk",
        concat_text(F.lit("NC_"), "c_customer_sk").alias("c_customer_id"),
        concat_text(F.lit("FName_"), "c_customer_sk").alias("c_first_name"),
        concat_text(F.lit("LName_"), "c_customer_sk").alias("c_last_name"),
        yyyymmdd(F.lit(created)).alias("c_first_sales_date_sk"),
        F.lit(created).cast("date").alias("c_created_date"),
    )
    return conform_schema(rows, schemas.RAW_CUSTOMER)


def generate_sales(
    existing_sales: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    stores: DataFrame,
    n: int,
    as_of: dt.datetime,
    seed: int,
    customer_id: int | None = None,
    new_customer_base: int | None = None,
) -> DataFrame:
    """n one-line tickets in raw sales layout.

    The customer is `customer_id` when given, else the i-th new key `new_customer_base + i` when
    that base is given, else drawn uniformly from `customers`.  Items and stores are drawn from
    their tables; the other columns uniformly from `SALE_RANGES`.
    """
    tickets = allocate_keys(existing_sales, "ss_ticket_number", n)
    if customer_id is not None:
        rows = tickets.withColumn("ss_customer_sk", F.lit(customer_id).cast("bigint"))
    elif new_customer_base is not None:
        first = tickets.agg(F.min("ss_ticket_number")).scalar()
        rows = tickets.withColumn("ss_customer_sk", (F.col("ss_ticket_number") - first + 1 + F.lit(new_customer_base)).cast("bigint"))
    else:
        rows = draw_parent(tickets, "ss_ticket_number", customers, "c_customer_sk", "ss_customer_sk", seed, "customer")
    rows = draw_parent(rows, "ss_ticket_number", items, "i_item_sk", "ss_item_sk", seed, "item")
    rows = draw_parent(rows, "ss_ticket_number", stores, "s_store_sk", "ss_store_sk", seed, "store")
    drawn = {}
    for col, (lo, hi) in SALE_RANGES.items():
        value = uniform_int(lo, hi, seed, col, "ss_ticket_number")
        if col not in ("ss_sold_date_sk", "ss_sold_time_sk", "ss_cdemo_sk", "ss_hdemo_sk", "ss_addr_sk", "ss_promo_sk", "ss_quantity"):
            value = value.cast("decimal(7,2)")
        drawn[col] = value
    ts = ts_literal(as_of)
    rows = rows.select(
        "*",
        *[v.alias(k) for k, v in drawn.items()],
        F.to_date(ts).alias("ss_sold_date"),
        clock_text(ts).alias("ss_sold_time"),
    )
    return conform_schema(rows, schemas.RAW_STORE_SALES)


class RawTables:
    """The live raw customer and sales tables: the source's rows, read in place, and what was appended since.

    Appended rows are written once, as INSERT changes under `root`.  They belong to the raw tables and are
    at the same time the feeds from which a refresh reads what is new since its last run.
    """

    def __init__(self, spark: SparkSession, root: str, src: Sources):
        self.spark = spark
        self.root = root.rstrip("/")
        self.src = src
        self.feed_paths = {name: f"{self.root}/appended/{name}" for name in ("customer_changes", "store_sales_changes")}
        for name, path in self.feed_paths.items():
            empty_table(spark, schemas.FEED_SCHEMAS[name]).write.mode("ignore").parquet(path)

    def appended(self, feed: str) -> DataFrame:
        return self.spark.read.schema(schemas.FEED_SCHEMAS[feed]).parquet(self.feed_paths[feed])

    def customers(self) -> DataFrame:
        source = conform_schema(with_created_date(self.src.customer(), self.src.date_dim()), schemas.RAW_CUSTOMER)
        return source.unionByName(conform_schema(self.appended("customer_changes"), schemas.RAW_CUSTOMER))

    def sales(self) -> DataFrame:
        dated = with_sold_date_time(self.src.store_sales(), self.src.date_dim(), self.src.time_dim())
        appended = conform_schema(self.appended("store_sales_changes"), schemas.RAW_STORE_SALES)
        return conform_schema(dated, schemas.RAW_STORE_SALES).unionByName(appended)

    def append(self, feed: str, rows: DataFrame, at: dt.datetime) -> None:
        """Append rows committed at `at` to the raw table that `feed` describes."""
        append_rows(as_insert_changes(rows, at), self.feed_paths[feed], schemas.FEED_SCHEMAS[feed])


def append_generated_sales_to(
    raw: RawTables,
    n: int = 10,
    new_customer: bool = False,
    customer_id: int | None = None,
    as_of: dt.datetime | None = None,
    seed: int | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Generate n sales (and, with `new_customer`, one new customer per sale), append them to the
    raw tables, and return (sales, new customers) as written.  An unknown `customer_id` fails
    before anything is written; with `new_customer` a `customer_id` is ignored."""
    spark = raw.spark
    as_of = as_of or dt.datetime.now(dt.UTC).replace(microsecond=0, tzinfo=None)
    seed = random.randrange(1 << 31) if seed is None else seed
    work = new_run_folder(spark, "generated")
    customers = raw.customers()
    new_customers = None
    base = None
    if new_customer:
        customer_id = None
        new_customers = materialize(generate_customers(customers, n, as_of.date()), f"{work}/customers")
        base = new_customers.agg(F.min("c_customer_sk")).first()[0] - 1
    elif customer_id is not None:
        if customers.filter(F.col("c_customer_sk") == F.lit(customer_id)).limit(1).count() == 0:
            raise ValueError(f"customer {customer_id} does not exist")
    sales = materialize(
        generate_sales(raw.sales(), customers, raw.src.item(), raw.src.store(), n, as_of, seed, customer_id, base),
        f"{work}/sales",
    )
    if new_customers is not None:
        raw.append("customer_changes", new_customers, as_of)
    raw.append("store_sales_changes", sales, as_of)
    return sales, new_customers


def generation_result(sales: DataFrame, new_customer: bool) -> DataFrame:
    """One row per generated sale: its customer, its ticket and whether the customer is new."""
    return sales.select(
        F.col("ss_customer_sk").alias("customer_id"),
        F.col("ss_ticket_number").alias("ticket_id"),
        F.lit(new_customer).alias("create_new_customer"),
    )


def as_insert_changes(rows: DataFrame, commit_ts: dt.datetime) -> DataFrame:
    """Appended raw rows as INSERT changes committed at one moment."""
    ts = ts_literal(commit_ts)
    return rows.select(
        "*",
        F.lit("INSERT").alias("_action"),
        F.lit(False).alias("_is_update"),
        F.lit((commit_ts - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)).cast("long").alias("_seq"),
        ts.alias("_commit_ts"),
    )


# The moment the generator jobs use by default: a sale time after the feeds' month.
GENERATION_TIME = dt.datetime(2025, 2, 1, 10, 30)


def _raw_tables(spark: SparkSession, source_dir: str, job: str) -> RawTables:
    return RawTables(spark, new_run_folder(spark, job), Sources(spark, source_dir))


def allocate_customer_keys(spark: SparkSession, source_dir: str, n: int = 1000) -> DataFrame:
    """n new customer keys after the largest existing one."""
    return allocate_keys(Sources(spark, source_dir).customer(), "c_customer_sk", n)


def create_customers(spark: SparkSession, source_dir: str, n: int = 1000, created: dt.date = GENERATION_TIME.date()) -> DataFrame:
    """n new customers appended to the raw customer table; returns them as written."""
    raw = _raw_tables(spark, source_dir, "new-customers")
    rows = materialize(generate_customers(raw.customers(), n, created), f"{raw.root}/generated/customers")
    raw.append("customer_changes", rows, dt.datetime.combine(created, dt.time()))
    return rows


def create_sales_random_customer(spark: SparkSession, source_dir: str, n: int = 1000, as_of: dt.datetime = GENERATION_TIME, seed: int | None = None) -> DataFrame:
    raw = _raw_tables(spark, source_dir, "new-sales")
    return append_generated_sales_to(raw, n, as_of=as_of, seed=seed)[0]


def create_sales_new_customers(spark: SparkSession, source_dir: str, n: int = 1000, as_of: dt.datetime = GENERATION_TIME, seed: int | None = None) -> DataFrame:
    raw = _raw_tables(spark, source_dir, "new-sales")
    return append_generated_sales_to(raw, n, new_customer=True, as_of=as_of, seed=seed)[0]


def create_sales_given_customer(
    spark: SparkSession, source_dir: str, n: int = 1000, customer_id: int = 1, as_of: dt.datetime = GENERATION_TIME, seed: int | None = None
) -> DataFrame:
    raw = _raw_tables(spark, source_dir, "new-sales")
    return append_generated_sales_to(raw, n, customer_id=customer_id, as_of=as_of, seed=seed)[0]


def append_generated_sales(
    spark: SparkSession,
    source_dir: str,
    n: int = 1000,
    new_customer: bool = False,
    customer_id: int | None = None,
    as_of: dt.datetime = GENERATION_TIME,
    seed: int | None = None,
) -> DataFrame:
    """Append generated sales (and new customers when asked); one result row per sale."""
    raw = _raw_tables(spark, source_dir, "new-sales")
    sales, _ = append_generated_sales_to(raw, n, new_customer, customer_id, as_of, seed)
    return generation_result(sales, new_customer)


# Reference SQL (DuckDB) for the deterministic generators, with the default n and dates.

ALLOCATE_CUSTOMER_KEYS_SQL = """
SELECT CAST(m.m + r.i AS BIGINT) AS c_customer_sk
FROM (SELECT coalesce(max(c_customer_sk), 0) AS m FROM customer_src) m, range(1, 1001) r(i)
"""

GENERATE_CUSTOMERS_SQL = f"""
SELECT k AS c_customer_sk, 'NC_' || CAST(k AS VARCHAR) AS c_customer_id, CAST(NULL AS BIGINT) AS c_current_cdemo_sk,
       CAST(NULL AS BIGINT) AS c_current_hdemo_sk, CAST(NULL AS BIGINT) AS c_current_addr_sk,
       CAST(NULL AS BIGINT) AS c_first_shipto_date_sk, CAST(20250201 AS BIGINT) AS c_first_sales_date_sk,
       CAST(NULL AS VARCHAR) AS c_salutation, 'FName_' || CAST(k AS VARCHAR) AS c_first_name,
       'LName_' || CAST(k AS VARCHAR) AS c_last_name, CAST(NULL AS VARCHAR) AS c_preferred_cust_flag,
       CAST(NULL AS BIGINT) AS c_birth_day, CAST(NULL AS BIGINT) AS c_birth_month, CAST(NULL AS BIGINT) AS c_birth_year,
       CAST(NULL AS VARCHAR) AS c_birth_country, CAST(NULL AS VARCHAR) AS c_login,
       CAST(NULL AS VARCHAR) AS c_email_address, CAST(NULL AS VARCHAR) AS c_last_review_date,
       DATE '2025-02-01' AS c_created_date
FROM ({ALLOCATE_CUSTOMER_KEYS_SQL}) a(k)
"""
