"""Reports over the refreshed star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.history import version_at
from tidemark.operators.relational import attach_scalar
from tidemark.plans.incremental import DIM_ITEM, DIM_STORE, FACT
from tidemark.plans.refresh_jobs import refreshed


def sales_by_month(fact: DataFrame, stores: DataFrame, items: DataFrame) -> DataFrame:
    """Sales per month, state of the store as it was at the sale, and category of the item.

    Sales without a time, a valid store version or a known item are counted under NULL.
    """
    sales = version_at(fact, stores, "store_id", "store_id", "sold_at", {"store_state": "store_state"})
    sales = sales.join(items.select("item_id", "category"), "item_id", "left")
    sums = [F.sum(c).alias(c) for c in ("quantity", "ext_sales_price", "coupon_amt", "paid_amount")]
    return sales.groupBy("sale_year", "sale_month", "store_state", "category").agg(
        F.count("*").alias("line_count"), F.count_distinct("ticket_number").alias("ticket_count"), *sums
    )


def monthly_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per month, store state and item category after a refresh from all feeds."""
    tables = refreshed(spark, source_dir)
    return sales_by_month(tables.read(FACT), tables.read(DIM_STORE), tables.read(DIM_ITEM))


def retention(fact: DataFrame) -> DataFrame:
    """How many customers of each month of first purchase buy again in later months, and for how much.

    Sales without a time are left out.
    """
    dated = fact.filter(F.col("sold_at").isNotNull())
    monthly = dated.groupBy("customer_id", F.trunc("sold_at", "month").alias("month")).agg(F.sum("paid_amount").alias("paid_amount"))
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    months = F.months_between("month", "cohort_month").cast("int")
    cohorts = monthly.join(first, "customer_id").groupBy("cohort_month", months.alias("months_after")).agg(
        F.count("*").alias("customer_count"), F.sum("paid_amount").cast("decimal(17,2)").alias("paid_amount")
    )
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return cohorts.join(sizes, "cohort_month").select("cohort_month", "months_after", "cohort_size", "customer_count", "paid_amount")


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention by month of first purchase after a refresh from all feeds."""
    return retention(refreshed(spark, source_dir).read(FACT))


def bought_together(fact: DataFrame) -> DataFrame:
    """Every pair of items that share a ticket: on how many tickets, and how many times as often as by chance.

    Lines without an item count only as part of their ticket.  A ticket's pairs come from a join on the
    ticket, so no ticket is held in memory whole.  The join and the counts of tickets use one
    shuffle of the lines.
    """
    lines = fact.select("ticket_number", "item_id").filter(F.col("ticket_number").isNotNull())
    lines = lines.repartition("ticket_number").distinct()
    baskets = lines.filter(F.col("item_id").isNotNull())
    items = baskets.groupBy("item_id").agg(F.count("*").alias("item_tickets"))
    others = items.select(F.col("item_id").alias("other_item_id"), F.col("item_tickets").alias("other_item_tickets"))
    pairs = baskets.join(baskets.select("ticket_number", F.col("item_id").alias("other_item_id")), "ticket_number")
    pairs = pairs.filter("item_id < other_item_id").groupBy("item_id", "other_item_id").agg(F.count("*").alias("ticket_count"))
    pairs = attach_scalar(pairs.join(items, "item_id").join(others, "other_item_id"), lines.agg(F.count_distinct("ticket_number")), "tickets")
    lift = F.col("ticket_count") * F.col("tickets") / (F.col("item_tickets").cast("double") * F.col("other_item_tickets"))
    return pairs.select("item_id", "other_item_id", "ticket_count", "item_tickets", "other_item_tickets", lift.alias("lift"))


def items_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of items on one ticket after a refresh from all feeds."""
    return bought_together(refreshed(spark, source_dir).read(FACT))
