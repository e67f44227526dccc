"""Building the warehouse from the source tables: sampled bronze, cleaned silver, seeded
dimensions and the sales fact.

Each table function takes its input DataFrames and returns one table, so the same functions
build a sampled warehouse (each layer reading the previous layer) or the full silver and gold
start state (reading the whole source).  Cleaning and dimension seeding are narrow
transformations with no shuffle; the fact leaves out the sales of keys that a dimension lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import time_text
from tidemark.operators.relational import (
    cohort_join,
    key_presence,
    keep_valid,
    layer_counts,
    lookup_join,
    require_keys,
    star_join,
)
from tidemark.operators.sampling import hash_sample_condition, sample_fraction, sample_seeded
from tidemark.plans import rules
from tidemark.plans.warehouse import Sources, Warehouse
from tidemark.sources import schemas


def with_created_date(customer: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Raw customer rows: the source columns plus c_created_date, the date of the first-sale key."""
    return lookup_join(customer, date_dim, "c_first_sales_date_sk", "d_date_sk", {"c_created_date": "d_date"})


def with_sold_date_time(sales: DataFrame, date_dim: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Raw sales rows: the source columns plus the sold date and the unpadded H:M:S time text."""
    dated = lookup_join(sales, date_dim, "ss_sold_date_sk", "d_date_sk", {"ss_sold_date": "d_date"})
    return lookup_join(
        dated, time_dim, "ss_sold_time_sk", "t_time_sk", {"ss_sold_time": time_text("t_hour", "t_minute", "t_second")}
    )


def with_closed_date(store: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Raw store rows: the source columns plus closed_date, the date of the closing-date key."""
    return lookup_join(store, date_dim, "s_closed_date_sk", "d_date_sk", {"closed_date": "d_date"})


def bronze_customer(customer: DataFrame, date_dim: DataFrame, percent: float = 3, seed: int = 25) -> DataFrame:
    """A repeatable ~percent% sample of customers by key hash, with their created date."""
    sampled = sample_seeded(require_keys(customer, ["c_customer_sk"]), ["c_customer_sk"], percent, seed)
    return with_created_date(sampled, date_dim).select(*schemas.column_names(schemas.RAW_CUSTOMER))


def bronze_store_sales(
    sales: DataFrame,
    cohort: DataFrame,
    date_dim: DataFrame,
    time_dim: DataFrame,
    percent: float = 1,
    seed: int | None = None,
    cohort_percent: float | None = None,
    cohort_seed: int | None = None,
) -> DataFrame:
    """The cohort's sales with sold date and time text, sampled.

    Without `seed` every row is kept independently with p = percent/100 (a Bernoulli sample);
    with `seed` a line is kept by a hash of seed, ticket and item, so repeated lines go together.
    When the cohort is itself a key-hash sample, passing its percent and seed filters the sales
    by the same hash before the semi join, cutting them down before any shuffle.
    The sample is taken before the lookups; they are one-to-one, so the result is the same as
    sampling afterwards, with less work.
    """
    rows = sales
    if cohort_percent is not None and cohort_seed is not None:
        rows = rows.filter(hash_sample_condition(["ss_customer_sk"], cohort_percent, cohort_seed))
    members = cohort_join(rows, cohort, "ss_customer_sk", "c_customer_sk")
    if seed is None:
        sampled = sample_fraction(members, percent)
    else:
        sampled = sample_seeded(members, ["ss_ticket_number", "ss_item_sk"], percent, seed)
    return with_sold_date_time(sampled, date_dim, time_dim).select(*schemas.column_names(schemas.RAW_STORE_SALES))


def bronze_item(item: DataFrame) -> DataFrame:
    """Items copied unchanged."""
    return item.select(*schemas.column_names(schemas.RAW_ITEM))


def bronze_store(store: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Stores with their closing date."""
    return with_closed_date(store, date_dim).select(*schemas.column_names(schemas.RAW_STORE))


def _silver(raw: DataFrame, columns: dict, ddl: str) -> DataFrame:
    out = raw.select(*[expr.alias(name) for name, expr in columns.items()], F.lit(False).alias("is_deleted"))
    return out.select(*schemas.column_names(ddl))


def silver_customer(raw: DataFrame) -> DataFrame:
    """Renamed customers with a key, e-mail hashed, attribute hash, live tombstone flag."""
    return _silver(require_keys(raw, ["c_customer_sk"]), rules.silver_customer_columns(), schemas.SILVER_CUSTOMER)


def silver_store_sales(raw: DataFrame) -> DataFrame:
    """Valid sales lines renamed, with the sale timestamp; repeated lines stay repeated."""
    valid = keep_valid(raw, ["ss_customer_sk", "ss_item_sk", "ss_sales_price"], ["ss_quantity"])
    return _silver(valid, rules.silver_sales_columns(), schemas.SILVER_STORE_SALES)


def silver_item(raw: DataFrame) -> DataFrame:
    """Renamed items with a key and a live tombstone flag."""
    return _silver(require_keys(raw, ["i_item_sk"]), rules.silver_item_columns(), schemas.SILVER_ITEM)


def silver_store(raw: DataFrame) -> DataFrame:
    """Renamed stores with a key, attribute hash and a live tombstone flag."""
    return _silver(require_keys(raw, ["s_store_sk"]), rules.silver_store_columns(), schemas.SILVER_STORE)


def dim_customer(silver: DataFrame) -> DataFrame:
    """One open, current version per customer, valid from its created date."""
    cols = {n: F.col(n) for n in schemas.column_names(schemas.DIM_CUSTOMER) if n in silver.columns}
    cols.update(rules.dim_version_columns("created_date"))
    return silver.select(*[cols[n].alias(n) for n in schemas.column_names(schemas.DIM_CUSTOMER)])


def dim_item(silver: DataFrame) -> DataFrame:
    """Items without the tombstone column."""
    return silver.select(*schemas.column_names(schemas.DIM_ITEM))


def dim_store(silver: DataFrame) -> DataFrame:
    """One open, current version per store from its add date, discontinued stores included."""
    cols = {n: F.col(n) for n in schemas.column_names(schemas.DIM_STORE) if n in silver.columns}
    cols.update(rules.dim_version_columns("add_date"))
    return silver.select(*[cols[n].alias(n) for n in schemas.column_names(schemas.DIM_STORE)])


def fact_store_sales(silver: DataFrame, customers: DataFrame, items: DataFrame, stores: DataFrame, work: str | None = None) -> DataFrame:
    """Silver sales whose customer, item and store exist, with calendar parts of the sale time.

    `work` is that of `star_join`.
    """
    known = star_join(
        silver,
        [("customer_id", customers, "customer_id"), ("item_id", items, "item_id"), ("store_id", stores, "store_id")],
        work,
    )
    cols = rules.fact_columns_from_silver()
    return known.select(*[cols[n].alias(n) for n in schemas.column_names(schemas.FACT_STORE_SALES)])


def orphan_sales(silver: DataFrame, customers: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """Silver sales lines the fact drops, with one flag per missing (or NULL) dimension key."""
    flagged = key_presence(
        silver.select("ticket_number", "customer_id", "item_id", "store_id"),
        [
            ("customer_id", customers, "customer_id", "__has_customer"),
            ("item_id", items, "item_id", "__has_item"),
            ("store_id", stores, "store_id", "__has_store"),
        ],
    )
    return flagged.filter(~(F.col("__has_customer") & F.col("__has_item") & F.col("__has_store"))).select(
        "ticket_number",
        "customer_id",
        "item_id",
        "store_id",
        (~F.col("__has_customer")).alias("missing_customer"),
        (~F.col("__has_item")).alias("missing_item"),
        (~F.col("__has_store")).alias("missing_store"),
    )


def build_warehouse(
    src: Sources,
    wh: Warehouse,
    customer_percent: float = 3,
    customer_seed: int = 25,
    sales_percent: float = 1,
    sales_seed: int | None = None,
) -> dict[tuple[str, str], DataFrame]:
    """Write all twelve tables, each layer reading the previous layer's written output."""
    date_dim, time_dim = src.date_dim(), src.time_dim()
    out: dict[tuple[str, str], DataFrame] = {}

    def put(layer: str, name: str, df: DataFrame) -> DataFrame:
        out[(layer, name)] = wh.write(layer, name, df)
        return out[(layer, name)]

    b_customer = put("bronze", "customer", bronze_customer(src.customer(), date_dim, customer_percent, customer_seed))
    b_sales = put(
        "bronze",
        "store_sales",
        bronze_store_sales(
            src.store_sales(),
            b_customer,
            date_dim,
            time_dim,
            sales_percent,
            sales_seed,
            cohort_percent=customer_percent,
            cohort_seed=customer_seed,
        ),
    )
    b_item = put("bronze", "item", bronze_item(src.item()))
    b_store = put("bronze", "store", bronze_store(src.store(), date_dim))
    s_customer = put("silver", "customer", silver_customer(b_customer))
    s_sales = put("silver", "store_sales", silver_store_sales(b_sales))
    s_item = put("silver", "item", silver_item(b_item))
    s_store = put("silver", "store", silver_store(b_store))
    put_gold(wh, out, s_customer, s_sales, s_item, s_store)
    return out


def put_gold(
    wh: Warehouse,
    out: dict[tuple[str, str], DataFrame],
    s_customer: DataFrame,
    s_sales: DataFrame,
    s_item: DataFrame,
    s_store: DataFrame,
) -> None:
    d_customer = wh.write("gold", "dim_customer", dim_customer(s_customer), dealt=True)
    d_item = wh.write("gold", "dim_item", dim_item(s_item))
    d_store = wh.write("gold", "dim_store", dim_store(s_store))
    out[("gold", "dim_customer")] = d_customer
    out[("gold", "dim_item")] = d_item
    out[("gold", "dim_store")] = d_store
    out[("gold", "fact_store_sales")] = put_fact(wh, s_sales, d_customer, d_item, d_store)


def put_fact(wh: Warehouse, sales: DataFrame, customers: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """Write the sales fact; the written silver sales lie in the fact's parts already."""
    fact = fact_store_sales(sales, customers, items, stores, f"{wh.root}/work")
    return wh.write("gold", "fact_store_sales", fact, dealt=True)


def build_start_state(
    src: Sources, wh: Warehouse, tables: set[tuple[str, str]] | None = None
) -> dict[tuple[str, str], DataFrame]:
    """Silver and gold over the whole source (no sample): the state incremental refreshes start from.

    With `tables`, only those tables (and the dimensions a fact needs) are written.
    """
    wanted = set(tables) if tables is not None else {(layer, name) for layer, name, _ in schemas.WAREHOUSE_TABLES if layer != "bronze"}
    if ("gold", "fact_store_sales") in wanted:
        wanted |= {("gold", "dim_customer"), ("gold", "dim_item"), ("gold", "dim_store"), ("silver", "store_sales")}
    date_dim, time_dim = src.date_dim(), src.time_dim()
    silvers = {
        "customer": lambda: silver_customer(with_created_date(src.customer(), date_dim)),
        "store_sales": lambda: silver_store_sales(with_sold_date_time(src.store_sales(), date_dim, time_dim)),
        "item": lambda: silver_item(src.item()),
        "store": lambda: silver_store(src.store()),
    }
    dims = {"dim_customer": ("customer", dim_customer), "dim_item": ("item", dim_item), "dim_store": ("store", dim_store)}
    out: dict[tuple[str, str], DataFrame] = {}
    for name, build in silvers.items():
        needs = ("silver", name) in wanted or any(
            ("gold", d) in wanted for d, (base, _) in dims.items() if base == name
        )
        if needs:
            out[("silver", name)] = wh.write("silver", name, build())
    for d, (base, seed) in dims.items():
        if ("gold", d) in wanted:
            out[("gold", d)] = wh.write("gold", d, seed(out[("silver", base)]), dealt=True)
    if ("gold", "fact_store_sales") in wanted:
        out[("gold", "fact_store_sales")] = put_fact(
            wh, out[("silver", "store_sales")], out[("gold", "dim_customer")], out[("gold", "dim_item")], out[("gold", "dim_store")]
        )
    return {k: v for k, v in out.items() if k in wanted}


def warehouse_counts(tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Row counts of the written tables, in layer order."""
    order = [(layer, name) for layer, name, _ in schemas.WAREHOUSE_TABLES if (layer, name) in tables]
    return layer_counts([(layer, name, tables[(layer, name)]) for layer, name in order])
