"""Edge cases of the retail rules on small hand-built tables."""

import datetime as dt
import decimal
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.functions.columns import assemble_timestamp, attribute_hash, hash_pii
from tidemark.plans import bootstrap, rules
from tidemark.plans.incremental import (
    DIM_CUSTOMER, DIM_ITEM, DIM_STORE, FACT, SILVER_CUSTOMER, SILVER_ITEM, SILVER_SALES, SILVER_STORE, apply_changes,
)
from tidemark.sources import schemas
from tidemark.sources.tables import conform_schema

D = decimal.Decimal
COMMIT = dt.datetime(2025, 1, 10, 8, 0, 5)


def test_timestamp_from_date_and_unpadded_time(spark):
    df = spark.createDataFrame(
        [(dt.date(2001, 2, 3), "9:5:7"), (None, "9:5:7"), (dt.date(2001, 2, 3), None)], "d DATE, t STRING"
    )
    got = [r[0] for r in df.select(assemble_timestamp("d", "t")).collect()]
    assert got == [dt.datetime(2001, 2, 3, 9, 5, 7), None, None]
    bad = spark.createDataFrame([(dt.date(2001, 2, 3), "9:x:7")], "d DATE, t STRING")
    with pytest.raises(Exception):
        bad.select(assemble_timestamp("d", "t")).collect()


def test_hashes(spark):
    df = spark.createDataFrame([("abc", None, None), (None, None, None)], "e STRING, a BIGINT, b DATE")
    got = df.select(hash_pii("e"), attribute_hash("e", "a", "b")).collect()
    assert got[0][0] == "900150983cd24fb0d6963f7d28e17f72"
    assert got[1][0] is None
    assert got[1][1] == "d41d8cd98f00b204e9800998ecf8427e"


def customer(sk, first="Ann", day=1, month=12):
    return {"c_customer_sk": sk, "c_customer_id": f"C{sk}", "c_first_name": first, "c_last_name": "Lee",
            "c_birth_day": day, "c_birth_month": month, "c_birth_year": 1980, "c_created_date": dt.date(2024, 1, 1)}


def sale(ticket, item, qty=1, store=100, date=dt.date(2024, 1, 15), time="10:0:0", cust=1):
    return {"ss_ticket_number": ticket, "ss_item_sk": item, "ss_customer_sk": cust, "ss_store_sk": store,
            "ss_quantity": qty, "ss_sales_price": D("2.50"), "ss_net_paid": D("2.50"), "ss_sold_date": date, "ss_sold_time": time}


def frame(spark, rows, ddl, **meta):
    """Rows given as dicts, conformed to a declared layout; change metadata added when given."""
    names = [n for n, _ in schemas.columns(ddl)]
    base = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.struct_type(ddl)) if rows else \
        spark.createDataFrame([], schemas.struct_type(ddl))
    return conform_schema(base, ddl)


def feed(spark, rows, ddl):
    """Change rows as dicts with their own _action and _seq, committed in one tick."""
    full = [dict(r, _is_update=r.get("_is_update", False), _commit_ts=COMMIT + dt.timedelta(microseconds=r["_seq"])) for r in rows]
    return frame(spark, full, ddl)


@pytest.fixture(scope="module")
def warehouse(spark):
    raw_customers = frame(spark, [customer(1)], schemas.RAW_CUSTOMER)
    raw_items = frame(spark, [{"i_item_sk": 10, "i_item_id": "I10"}, {"i_item_sk": 11, "i_item_id": "I11"}], schemas.RAW_ITEM)
    raw_stores = frame(spark, [{"s_store_sk": 100, "s_store_id": "S100", "s_zip": "10001"}], schemas.RAW_STORE)
    raw_sales = frame(spark, [sale(500, 10), sale(500, 11), sale(800, 10)], schemas.RAW_STORE_SALES)
    s_c = bootstrap.silver_customer(raw_customers)
    s_i = bootstrap.silver_item(raw_items)
    s_s = bootstrap.silver_store(raw_stores)
    s_ss = bootstrap.silver_store_sales(raw_sales)
    d_c, d_i, d_s = bootstrap.dim_customer(s_c), bootstrap.dim_item(s_i), bootstrap.dim_store(s_s)
    state = {
        SILVER_CUSTOMER: s_c, SILVER_ITEM: s_i, SILVER_STORE: s_s, SILVER_SALES: s_ss,
        DIM_CUSTOMER: d_c, DIM_ITEM: d_i, DIM_STORE: d_s, FACT: bootstrap.fact_store_sales(s_ss, d_c, d_i, d_s),
    }
    feeds = {
        "store_sales_changes": feed(spark, [
            dict(sale(500, 10, qty=0), _action="UPDATE", _seq=1),                     # becomes invalid
            dict(sale(600, 10, store=999), _action="INSERT", _seq=2),                 # unknown store
            dict(sale(700, 12), _action="INSERT", _seq=3),                            # item created in the same tick
            dict(sale(800, 10, date=dt.date(2024, 3, 2)), _action="UPDATE", _seq=4),  # moved to another month
        ], schemas.STORE_SALES_CHANGES),
        "item_changes": feed(spark, [{"i_item_sk": 12, "i_item_id": "I12", "_action": "INSERT", "_seq": 1}], schemas.ITEM_CHANGES),
        "store_changes": feed(spark, [dict({"s_store_sk": 100, "s_store_id": "S100", "s_zip": "10002"}, _action="UPDATE", _seq=1)], schemas.STORE_CHANGES),
        "customer_changes": feed(spark, [
            dict(customer(1, day=11, month=2), _action="UPDATE", _seq=1),             # day and month swapped
            dict(customer(2), _action="DELETE", _is_update=True, _seq=2),             # key change: 2 becomes 3
            dict(customer(3), _action="INSERT", _is_update=True, _seq=2),
        ], schemas.CUSTOMER_CHANGES),
    }
    return state, apply_changes(state, feeds, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def keyed(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_invalid_update_tombstones_one_line_only(warehouse):
    _, result = warehouse
    silver = keyed(result.tables[SILVER_SALES], "ticket_number", "item_id", "quantity", "is_deleted")
    assert (500, 10, 1, True) in silver and (500, 11, 1, False) in silver
    fact = keyed(result.tables[FACT], "ticket_number", "item_id")
    assert (500, 10) not in fact and (500, 11) in fact


def test_unknown_store_stays_in_silver_and_is_reported(warehouse):
    _, result = warehouse
    assert (600, 10, False) in keyed(result.tables[SILVER_SALES], "ticket_number", "item_id", "is_deleted")
    assert (600, 10) not in keyed(result.tables[FACT], "ticket_number", "item_id")
    assert keyed(result.tick_orphans, "ticket_number", "missing_customer", "missing_item", "missing_store") == [(600, False, False, True)]


def test_new_item_and_its_first_sale_in_one_tick(warehouse):
    _, result = warehouse
    assert (700, 12) in keyed(result.tables[FACT], "ticket_number", "item_id")


def test_moved_sale_gets_new_date_parts(warehouse):
    _, result = warehouse
    assert keyed(result.tables[FACT].filter(F.col("ticket_number") == 800), "sale_year", "sale_month", "sale_day") == [(2024, 3, 2)]


def test_swapped_birth_day_and_month_keep_the_hash_but_open_a_version(warehouse):
    state, result = warehouse
    before = keyed(state[SILVER_CUSTOMER], "attribute_hash")
    after = keyed(result.tables[SILVER_CUSTOMER].filter(F.col("customer_id") == 1), "attribute_hash")
    assert before == after
    versions = keyed(result.tables[DIM_CUSTOMER].filter(F.col("customer_id") == 1), "birth_day", "current_flag")
    assert versions == [(1, False), (11, True)]


def test_key_change_inserts_the_new_key(warehouse):
    _, result = warehouse
    assert keyed(result.tables[SILVER_CUSTOMER], "customer_id", "is_deleted") == [(1, False), (3, False)]


def test_store_zip_change_opens_a_version_with_a_new_hash(warehouse):
    _, result = warehouse
    rows = keyed(result.tables[DIM_STORE], "store_zip", "current_flag", "attribute_hash")
    assert [r[:2] for r in rows] == [("10001", False), ("10002", True)]
    assert rows[0][2] != rows[1][2]


def test_fact_keeps_one_row_per_sale_over_two_customer_versions(spark, warehouse):
    _, result = warehouse
    silver = result.tables[SILVER_SALES].filter(~F.col("is_deleted"))
    fact = bootstrap.fact_store_sales(silver, result.tables[DIM_CUSTOMER], result.tables[DIM_ITEM], result.tables[DIM_STORE])
    assert fact.filter(F.col("ticket_number") == 500).count() == 1


def test_small_column_helpers(spark):
    from tidemark.functions import batch_clock, cast_value, null_default

    df = spark.createDataFrame([(None, "7"), (5, "x")], "n BIGINT, t STRING")
    rows = df.select(null_default("n", ""), null_default("n", 0)).collect()
    assert [tuple(r) for r in rows] == [("", 0), ("5", 5)]
    assert df.filter("t = '7'").select(cast_value("t", "BIGINT")).first()[0] == 7
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        df.select(cast_value("t", "BIGINT")).collect()
    fixed = dt.datetime(2025, 2, 1, 10, 30)
    assert df.select(batch_clock(fixed)).distinct().collect()[0][0] == fixed
