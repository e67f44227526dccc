"""Jobs over a standing warehouse: rows are appended to its live raw tables, and the next refresh carries them on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.history import current_rows
from tidemark.operators.relational import layer_counts
from tidemark.plans import bootstrap
from tidemark.plans.generate import GENERATION_TIME, RawTables, append_generated_sales_to
from tidemark.plans.incremental import DIM_CUSTOMER, FACT, SILVER_SALES, WRITE_ORDER
from tidemark.plans.warehouse import Sources, Warehouse
from tidemark.sources import schemas
from tidemark.sources.tables import materialize, new_run_folder
from tidemark.streaming.refresh import run_refresh
from tidemark.streaming.state import TableVersions


class StandingWarehouse:
    """Live raw tables with the silver and gold tables that a refresh keeps current from their appended rows."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str):
        self.spark = spark
        self.root = root
        self.raw = RawTables(spark, f"{root}/raw", Sources(spark, source_dir))
        start = Warehouse(spark, f"{root}/start")
        bootstrap.build_start_state(self.raw.src, start)
        self.start_paths = {key: start.path(*key) for key in WRITE_ORDER}
        self.versions = TableVersions(spark, f"{root}/live")
        self.versions.commit(-1, self.start_paths)

    def refresh(self) -> TableVersions:
        """Carry on what was appended since the last refresh; the stream's checkpoint knows where that ended."""
        self.versions = run_refresh(self.spark, f"{self.root}/live", self.raw.feed_paths)
        return self.versions


def standing_warehouse_growth(
    spark: SparkSession, source_dir: str, first: dt.datetime = GENERATION_TIME, seed: int | None = None
) -> DataFrame:
    """Row counts of four tables at the start and after each of three rounds of appended sales.

    The rounds append one sale of a random customer, two of new customers and two of the customer with
    the smallest key, a minute apart; each is followed by a refresh.
    """
    root = new_run_folder(spark, "standing")
    warehouse = StandingWarehouse(spark, source_dir, root)
    known = warehouse.raw.src.customer().agg(F.min("c_customer_sk")).first()[0]
    rounds = [{"n": 1}, {"n": 2, "new_customer": True}, {"n": 2, "customer_id": known}]

    def count(step: int) -> DataFrame:
        tables = [("bronze", "store_sales", warehouse.raw.sales())]
        tables += [(*key, warehouse.versions.read(key)) for key in (SILVER_SALES, FACT, DIM_CUSTOMER)]
        counts = layer_counts(tables).select(F.lit(step).alias("step"), "layer", "table_name", "row_count")
        return materialize(counts, f"{root}/counts/{step}")

    steps = count(0)
    for i, options in enumerate(rounds):
        append_generated_sales_to(warehouse.raw, as_of=first + dt.timedelta(minutes=i), seed=seed, **options)
        warehouse.refresh()
        steps = steps.unionByName(count(i + 1))
    return steps


def _generated_to_fact(spark: SparkSession, source_dir: str, n: int, as_of: dt.datetime, seed: int | None, new_customer: bool) -> tuple[DataFrame, TableVersions]:
    """Append n generated sales, run one refresh, and return the sales' fact rows and the tables."""
    warehouse = StandingWarehouse(spark, source_dir, new_run_folder(spark, "generated-to-fact"))
    sales, _ = append_generated_sales_to(warehouse.raw, n, new_customer=new_customer, as_of=as_of, seed=seed)
    versions = warehouse.refresh()
    tickets = sales.select(F.col("ss_ticket_number").alias("ticket_number"))
    return versions.read(FACT).join(tickets, "ticket_number", "left_semi"), versions


def generated_sales_to_fact(
    spark: SparkSession, source_dir: str, n: int = 100, as_of: dt.datetime = GENERATION_TIME, seed: int | None = None
) -> DataFrame:
    """The fact rows of generated sales of existing customers, after the refresh that follows them."""
    return _generated_to_fact(spark, source_dir, n, as_of, seed, new_customer=False)[0]


def new_customer_sales_to_gold(
    spark: SparkSession, source_dir: str, n: int = 100, as_of: dt.datetime = GENERATION_TIME, seed: int | None = None
) -> DataFrame:
    """The fact rows of generated sales of new customers, each with its customer's current dimension version."""
    sales, versions = _generated_to_fact(spark, source_dir, n, as_of, seed, new_customer=True)
    customers = current_rows(versions.read(DIM_CUSTOMER)).select(
        "customer_id", "customer_ext_id", "first_name", "last_name", "created_date", "from_dt", "current_flag"
    )
    columns = schemas.column_names(schemas.FACT_STORE_SALES)
    return sales.join(customers, "customer_id").select(*columns, *customers.columns[1:])
