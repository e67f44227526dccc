"""Large tables are shuffled once in a merge, and not at all when a fact is checked against its dimensions."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators.changes import key_marks, net_changes, split_by_marks
from tidemark.operators.merge import fact_merge, soft_delete_upsert
from tidemark.operators.relational import star_join
from tidemark.operators.published import publish_moves, soft_delete_moves
from tidemark.plans import refresh_jobs, repair_jobs
from tidemark.plans.incremental import DIM_CUSTOMER, DIM_ITEM, DIM_STORE, FACT, SILVER_CUSTOMER, SILVER_SALES, apply_changes
from tidemark.plans.warehouse import Sources, write_table
from tidemark.sources import schemas
from tidemark.sources.tables import conform_schema, materialize
from tidemark.streaming.state import TableVersions


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan(df) -> str:
    """The plan as it ran, without the one that it began with."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_merges_deal_rows_into_parts_in_one_shuffle(spark, no_automatic_broadcast):
    changes = spark.createDataFrame(
        [(1, 2, "b", True), (2, 3, "c", False), (3, 4, "d", True), (3, 7, "e", False)], "_tick INT, k INT, v STRING, _live BOOLEAN"
    )
    rows = [(1, "x"), (2, "x"), (2, "y"), (3, "x"), (3, "y"), (None, "z")]
    silver = spark.createDataFrame([(*r, False) for r in rows], "k INT, v STRING, is_deleted BOOLEAN")
    kept = soft_delete_upsert(silver, changes, ["k"], pieces=6)
    fact = fact_merge(spark.createDataFrame(rows, "k INT, v STRING"), changes, ["k"], pieces=6)
    assert {tuple(r) for r in kept.collect()} == {
        (1, "x", False), (2, "b", False), (3, "x", True), (3, "y", True), (4, "d", False), (None, "z", False)
    }
    assert kept.count() == 6
    assert sorted(map(tuple, fact.collect()), key=str) == [(1, "x"), (2, "b"), (4, "d"), (None, "z")]
    for merged in (kept, fact):
        assert plan(merged).count("hashpartitioning(__piece") == 1 and "Join" not in plan(merged)


def test_facts_stay_where_they_are_when_few_keys_are_missing(spark, tmp_path):
    facts = spark.range(1000).selectExpr("id", "if(id % 10 = 0, null, id % 7) AS k")
    dim = spark.range(500_000).selectExpr("id AS d", "repeat('a', 100) AS text").filter("d <> 3")
    dim.unionByName(dim.filter("d = 5")).write.parquet(f"{tmp_path}/dim")
    known = star_join(facts, [("k", spark.read.parquet(f"{tmp_path}/dim"), "d")], f"{tmp_path}/work")
    assert "Exchange hashpartitioning" not in plan(known)
    assert known.exceptAll(facts.filter("k <> 3")).isEmpty() and known.count() == facts.filter("k <> 3").count()


def test_rows_without_changed_keys_are_told_apart_unshuffled(spark, tmp_path):
    spark.range(20_000).selectExpr("id % 10000 AS k", "if(id % 7 = 0, null, id) AS j", "'x' AS v").write.parquet(f"{tmp_path}/table")
    table = spark.read.parquet(f"{tmp_path}/table")
    changes = table.filter("k % 100 = 0")
    key_marks(changes, ["k", "j"]).write.parquet(f"{tmp_path}/marks")
    near, rest = split_by_marks(table, spark.read.parquet(f"{tmp_path}/marks"), ["k", "j"])
    assert near.unionByName(rest).exceptAll(table).isEmpty() and near.count() + rest.count() == 20_000
    assert changes.exceptAll(near).isEmpty() and near.count() < 400
    assert near.columns == rest.columns == table.columns
    for part in (near, rest):
        part.collect()
        assert "Exchange hashpartitioning" not in plan(part)


def test_a_refresh_shuffles_only_rows_that_may_have_changed(spark, tmp_path):
    """Made-up customers, of whom one changes."""
    customer = schemas.column_names(schemas.SILVER_CUSTOMER)
    ids = spark.range(1000).withColumnsRenamed({"id": "customer_id"}).withColumn("is_deleted", F.lit(False))
    silver = materialize(conform_schema(ids, schemas.SILVER_CUSTOMER), f"{tmp_path}/silver")
    dim = materialize(conform_schema(ids.withColumn("current_flag", F.lit(True)), schemas.DIM_CUSTOMER), f"{tmp_path}/dim")
    change = spark.sql("SELECT 7L c_customer_sk, 'New' c_first_name, 'UPDATE' _action, 1L _seq, timestamp_ntz'2025-01-03 04:05:06' _commit_ts")
    feeds = {"customer_changes": conform_schema(change, schemas.CUSTOMER_CHANGES)}
    tables = apply_changes({SILVER_CUSTOMER: silver, DIM_CUSTOMER: dim}, feeds, f"{tmp_path}/work").tables
    for key, count in ((SILVER_CUSTOMER, 1000), (DIM_CUSTOMER, 1001)):
        rows = tables[key].collect()
        assert len(rows) == count and [r.customer_id for r in rows if r.first_name == "New"] == [7]
        # The rows that no change can concern are scanned and passed on, beside the merge.
        last = tables[key]._jdf.queryExecution().optimizedPlan()
        assert last.nodeName() == "Union", last.toString()
    assert tables[SILVER_CUSTOMER].columns == customer


def test_a_rebuild_shuffles_only_rows_that_may_have_changed(spark, sf0001, tmp_path, monkeypatch):
    merged = {}
    plain = repair_jobs.apply_net_changes
    monkeypatch.setattr(repair_jobs, "apply_net_changes", lambda old, net, keys, columns: merged.setdefault(keys, (old, net)) and plain(old, net, keys, columns))
    repair_jobs.rebuild_from_changes(spark, sf0001, f"{tmp_path}/rebuilt")
    old, net = merged[("ss_ticket_number", "ss_item_sk")]
    assert 0 < old.count() <= 2 * net.count() < Sources(spark, sf0001).store_sales().count()


def test_a_table_in_few_parts_is_written_unshuffled(spark, tmp_path):
    rows = conform_schema(spark.range(640).withColumnsRenamed({"id": "customer_id"}), schemas.SILVER_CUSTOMER)
    tasks = rows.rdd.getNumPartitions()
    write_table(rows, f"{tmp_path}/table", SILVER_CUSTOMER)
    names = {f.rsplit("/", 1)[1].split("-")[1] for f in spark.read.parquet(f"{tmp_path}/table").inputFiles()}
    assert len(names) == tasks and spark.read.parquet(f"{tmp_path}/table").count() == 640


def test_merges_shuffle_changes_once(spark, no_automatic_broadcast):
    changes = spark.createDataFrame([(1, 2, "b", True), (2, 2, "c", False)], "_tick INT, k INT, v STRING, _live BOOLEAN")
    silver = spark.createDataFrame([(1, "x", False), (2, "y", False)], "k INT, v STRING, is_deleted BOOLEAN")
    kept, fact = soft_delete_upsert(silver, changes, ["k"], pieces=6), fact_merge(silver.select("k", "v"), changes, ["k"], pieces=6)
    assert {tuple(r) for r in kept.collect()} == {(1, "x", False), (2, "b", True)}
    assert [tuple(r) for r in fact.collect()] == [(1, "x")]
    assert plan(kept).count("Exchange hashpartitioning") == plan(fact).count("Exchange hashpartitioning") == 1


def test_net_changes_carry_only_the_wanted_columns(spark):
    rows = [(1, "a", "p", "INSERT", 1), (1, "b", "q", "INSERT", 2), (1, "b", "r", "INSERT", 2)]
    changes = spark.createDataFrame(rows, "k INT, v STRING, other STRING, _action STRING, _seq INT")
    nets = net_changes(changes.filter("other <> 'r'"), ["k"], columns=["k", "v"])
    assert [r.asDict() for r in nets.collect()] == [{"k": 1, "v": "b"}]
    with pytest.raises(Exception, match="share the highest _seq"):
        net_changes(changes, ["k"], columns=["k", "v"]).collect()


def test_published_rows_are_shuffled_once(spark, no_automatic_broadcast):
    changes = spark.createDataFrame([(1, 2, "b", True), (2, 2, "b", False)], "_tick INT, k INT, v STRING, _live BOOLEAN")
    silver = spark.createDataFrame([(1, "x", False), (2, "y", False)], "k INT, v STRING, is_deleted BOOLEAN")
    published = publish_moves(soft_delete_moves(silver, changes, ["k"]))
    assert {(r.tick_start, r._action, r.k, r.v, r.is_deleted) for r in published.collect()} == {
        (1, "DELETE", 2, "y", False), (1, "INSERT", 2, "b", False), (2, "DELETE", 2, "b", False), (2, "INSERT", 2, "b", True)
    }
    assert plan(published).count("Exchange hashpartitioning") == 1


def test_refused_sales_are_found_by_their_keys(spark, tmp_path, monkeypatch):
    """Made-up sales, of which the fact lacks one with known keys and one without."""
    sales = spark.range(1000).selectExpr("id AS ticket_number", "1L AS item_id", "if(id = 8, 9L, 1L) AS customer_id", "1L AS store_id", "false AS is_deleted")
    ids = spark.sql("SELECT 1L AS customer_id, 1L AS item_id, 1L AS store_id")
    tables = {SILVER_SALES: (sales, schemas.SILVER_STORE_SALES), FACT: (sales.filter("ticket_number NOT IN (7, 8)"), schemas.FACT_STORE_SALES)}
    tables |= {DIM_CUSTOMER: (ids, schemas.DIM_CUSTOMER), DIM_ITEM: (ids, schemas.DIM_ITEM), DIM_STORE: (ids, schemas.DIM_STORE)}
    versions = TableVersions(spark, f"{tmp_path}/live")
    versions.initialize({key: conform_schema(df, ddl) for key, (df, ddl) in tables.items()})
    near = []
    plain = repair_jobs.split_by_marks
    monkeypatch.setattr(repair_jobs, "split_by_marks", lambda *args: near.append(plain(*args)) or near[-1])
    assert [r.ticket_number for r in repair_jobs.recover_sales(versions).collect()] == [7]
    assert near and near[0][0].count() < 10 and versions.read(FACT).count() == 999
    assert repair_jobs.recover_sales(versions).isEmpty()


def test_calendar_parts_are_not_shuffled_to_find_versions(spark, no_automatic_broadcast):
    fact = conform_schema(
        spark.sql("SELECT 1L customer_id, timestamp_ntz'2025-01-03 04:05:06' sold_at, 2025 sale_year, 1 sale_month, 3 sale_day, 4 sale_hour, 5 sale_minute"),
        schemas.FACT_STORE_SALES,
    )
    dim = conform_schema(spark.sql("SELECT 1L customer_id, 'Ann' first_name"), schemas.DIM_CUSTOMER)
    found = refresh_jobs._with_version(fact, dim, "customer_id", {"first_name": "first_name"})
    assert found.columns == [*fact.columns, "first_name"]
    assert [tuple(r) for r in found.collect()] == [(*fact.first(), "Ann")]
    assert "sale_" not in found._jdf.queryExecution().optimizedPlan().toString().split("Join", 1)[1]
