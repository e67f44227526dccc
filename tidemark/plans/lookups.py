"""Reads over the raw retail tables: newest customers, sales of given customers, samples,
key lookups, nested ticket lines and referential checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.nested import collect_objects, flatten_array
from tidemark.operators.relational import find_orphans, lookup_keys, next_key, top_k
from tidemark.operators.sampling import sample_n
from tidemark.plans.bootstrap import with_created_date
from tidemark.plans.warehouse import Sources

# The line fields nested per ticket, in sort order: (object field, raw sales column).
TICKET_LINE_FIELDS = {
    "item_sk": "ss_item_sk",
    "quantity": "ss_quantity",
    "sales_price": "ss_sales_price",
    "net_paid": "ss_net_paid",
}


def newest_customers(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k most recently created customers, NULL dates last, ties by key."""
    src = Sources(spark, source_dir)
    raw = with_created_date(src.customer(), src.date_dim())
    return top_k(raw, [F.col("c_created_date").desc_nulls_last(), F.col("c_customer_sk").asc_nulls_last()], k)


def sales_of_customers(spark: SparkSession, source_dir: str, customer_keys: Sequence[int] = (1, 5, 77)) -> DataFrame:
    """All raw sales lines of the listed customers."""
    return lookup_keys(Sources(spark, source_dir).store_sales(), "ss_customer_sk", customer_keys)


def sample_n_customers(spark: SparkSession, source_dir: str, n: int = 100, seed: int = 25) -> DataFrame:
    """Exactly n customers ranked by a seeded key hash."""
    return sample_n(Sources(spark, source_dir).customer(), "c_customer_sk", n, seed)


def ticket_lines(sales: DataFrame) -> DataFrame:
    """One row per ticket with its line count and sorted array of line objects."""
    return collect_objects(sales.filter(F.col("ss_ticket_number").isNotNull()), ["ss_ticket_number"], TICKET_LINE_FIELDS).withColumnRenamed(
        "ss_ticket_number", "ticket_number"
    )


def ticket_line_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    return ticket_lines(Sources(spark, source_dir).store_sales())


def flatten_ticket_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nested ticket lines unnested into one typed row per line."""
    nested = ticket_lines(Sources(spark, source_dir).store_sales())
    return flatten_array(nested, "lines", ["ticket_number"], {k: k for k in TICKET_LINE_FIELDS})


def sales_without_customer(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Raw sales lines whose customer key is unknown; with `strict` their existence fails the job."""
    src = Sources(spark, source_dir)
    return find_orphans(src.store_sales(), src.customer(), "ss_customer_sk", "c_customer_sk", strict)


def next_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The next free customer key and ticket number."""
    src = Sources(spark, source_dir)
    tickets = next_key(src.store_sales(), "ss_ticket_number", "next_ticket_number")
    return next_key(src.customer(), "c_customer_sk", "next_customer_sk").withColumn(
        "next_ticket_number", tickets.scalar()
    )


# Reference SQL (DuckDB, source tables as views under their names).

NEWEST_CUSTOMERS_SQL = """
SELECT c.*, d.d_date AS c_created_date
FROM customer_src c LEFT JOIN date_dim d ON c.c_first_sales_date_sk = d.d_date_sk
ORDER BY c_created_date DESC NULLS LAST, c_customer_sk ASC LIMIT 5
"""

SALES_OF_CUSTOMERS_SQL = "SELECT * FROM store_sales_src WHERE ss_customer_sk IN (1, 5, 77)"

SAMPLE_N_CUSTOMERS_SQL = """
SELECT * FROM customer_src WHERE c_customer_sk IS NOT NULL
ORDER BY ('0x' || substr(md5('25:' || CAST(c_customer_sk AS VARCHAR)), 1, 8))::UBIGINT, c_customer_sk
LIMIT 100
"""

TICKET_LINE_OBJECTS_SQL = """
SELECT ss_ticket_number AS ticket_number, count(*) AS line_count,
       list({'item_sk': ss_item_sk, 'quantity': ss_quantity, 'sales_price': ss_sales_price, 'net_paid': ss_net_paid}
            ORDER BY ss_item_sk NULLS FIRST, ss_quantity NULLS FIRST, ss_sales_price NULLS FIRST, ss_net_paid NULLS FIRST) AS lines
FROM store_sales_src WHERE ss_ticket_number IS NOT NULL GROUP BY ss_ticket_number
"""

FLATTEN_TICKET_OBJECTS_SQL = f"""
WITH t AS ({TICKET_LINE_OBJECTS_SQL}),
u AS (SELECT ticket_number, unnest(lines) AS l, unnest(range(len(lines))) AS position FROM t)
SELECT ticket_number, CAST(position AS INTEGER) AS position, l.item_sk AS item_sk, l.quantity AS quantity,
       l.sales_price AS sales_price, l.net_paid AS net_paid
FROM u
"""

SALES_WITHOUT_CUSTOMER_SQL = """
SELECT * FROM store_sales_src
WHERE ss_customer_sk IS NOT NULL
  AND ss_customer_sk NOT IN (SELECT c_customer_sk FROM customer_src WHERE c_customer_sk IS NOT NULL)
"""

NEXT_KEYS_SQL = """
SELECT coalesce((SELECT max(c_customer_sk) FROM customer_src), 0) + 1 AS next_customer_sk,
       coalesce((SELECT max(ss_ticket_number) FROM store_sales_src), 0) + 1 AS next_ticket_number
"""
