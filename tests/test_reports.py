"""Reports over small made-up facts and dimensions, NULLs and repeated rows included."""

import datetime as dt
from decimal import Decimal

from tidemark.plans.reports import bought_together, retention, sales_by_month
from tidemark.sources import schemas

JAN, FEB, APR = dt.datetime(2024, 1, 31, 23), dt.datetime(2024, 2, 1), dt.datetime(2024, 4, 30)


def sale(ticket, customer, item, store, at, paid):
    paid = None if paid is None else Decimal(paid)
    parts = [None] * 5 if at is None else [at.year, at.month, at.day, at.hour, at.minute]
    return (ticket, customer, item, store, 2, paid, paid, None, paid, at, *parts)


def fact(spark, rows):
    return spark.createDataFrame([sale(*r) for r in rows], schemas.struct_type(schemas.FACT_STORE_SALES))


def test_monthly_sales_use_the_store_as_it_was(spark):
    stores = spark.createDataFrame(
        [(1, "TX", None, FEB), (1, "CA", FEB, None), (2, "tx ", FEB, None)],
        "store_id BIGINT, store_state STRING, from_dt TIMESTAMP_NTZ, to_dt TIMESTAMP_NTZ",
    )
    items = spark.createDataFrame([(1, "Books"), (2, None)], "item_id BIGINT, category STRING")
    rows = [
        (1, 1, 1, 1, JAN, "1.50"), (1, 1, 1, 1, JAN, "1.50"), (2, 1, 1, 1, JAN, None),
        (3, 1, 1, 1, FEB, "2.00"), (4, 1, 2, 1, FEB, "3.00"), (5, 1, 9, 1, FEB, "4.00"),
        (6, 1, 1, 2, JAN, "5.00"), (7, 1, 1, 2, None, None),
    ]
    got = sales_by_month(fact(spark, rows), stores, items).collect()
    found = {tuple(r)[:4]: (r.line_count, r.ticket_count, r.quantity, r.paid_amount, r.coupon_amt) for r in got}
    assert found == {
        (2024, 1, "TX", "Books"): (3, 2, 6, Decimal("3.00"), None),
        (2024, 2, "CA", "Books"): (1, 1, 2, Decimal("2.00"), None),
        (2024, 2, "CA", None): (2, 2, 4, Decimal("7.00"), None),
        (2024, 1, None, "Books"): (1, 1, 2, Decimal("5.00"), None),
        (None, None, None, "Books"): (1, 1, 2, None, None),
    }


def test_retention_counts_customers_once_a_month(spark):
    rows = [
        (1, 1, 1, 1, JAN, "1.00"), (2, 1, 1, 1, FEB, "2.00"), (3, 1, 1, 1, FEB, "2.00"), (4, 1, 1, 1, APR, None),
        (5, 2, 1, 1, JAN, "1.00"), (6, 2, 1, 1, None, "9.00"), (7, 3, 1, 1, APR, "4.00"), (8, 4, 1, 1, None, "9.00"),
    ]
    january, april = dt.date(2024, 1, 1), dt.date(2024, 4, 1)
    assert sorted(map(tuple, retention(fact(spark, rows)).collect())) == [
        (january, 0, 2, 2, Decimal("2.00")),
        (january, 1, 2, 1, Decimal("4.00")),
        (january, 3, 2, 1, None),
        (april, 0, 1, 1, Decimal("4.00")),
    ]


def test_pairs_of_items_count_tickets_not_lines(spark):
    rows = [
        (1, 1, 7, 1, JAN, "1"), (1, 1, 5, 1, JAN, "1"), (1, 1, 5, 1, JAN, "1"), (1, 1, 6, 1, JAN, "1"),
        (2, 1, 5, 1, JAN, "1"), (2, 1, 7, 1, None, None), (3, 1, 6, 1, JAN, "1"), (4, 1, None, 1, JAN, "1"),
    ]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in bought_together(fact(spark, rows)).collect()}
    assert got == {(5, 7): (2, 2, 2, 2.0), (5, 6): (1, 2, 2, 1.0), (6, 7): (1, 2, 2, 1.0)}
    assert bought_together(fact(spark, [])).count() == 0
