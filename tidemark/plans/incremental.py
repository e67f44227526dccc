"""Keeping silver and gold current from the four change feeds.

`apply_changes` takes the eight silver and gold tables before a batch and the batch's change
rows of any of the four feeds, and returns the new states of the tables the batch touches.  The
batch may span many ticks (UTC minutes of the commit time); they are applied in time order with
the same result as running them one by one: per tick the silver tables first, then the
dimensions, then the fact, whose key checks see the dimensions as they are right after that
tick.  The work is a fixed number of joins, aggregations and windows whatever the number of
ticks, so a catch-up after a long stop costs about as much as one tick over the same changes.

The per-batch intermediates (net changes per feed, type 2 version events, the sales changes with
their key checks) are each used by several tables, so they are written once to the batch's work
folder and read back, which computes them once and cuts their lineage; their size is bounded by
the batch's changes, not by the tables.

Of the growing tables, only the rows whose keys may have changed go through the merges and their shuffles.
The rest stays as it is, and need not be written again (see `BatchResult.changed`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import ts_literal
from tidemark.operators.changes import key_marks, net_changes, split_by_marks, validate_actions, with_tick
from tidemark.operators.merge import (
    deal,
    fact_merge,
    presence_at_tick,
    project_changes,
    scd1_merge,
    scd2_events,
    scd2_merge,
    soft_delete_upsert,
)
from tidemark.operators.published import latest_row_moves, soft_delete_moves, version_moves
from tidemark.plans import rules
from tidemark.plans.warehouse import piece_count
from tidemark.sources.tables import materialize

SILVER_CUSTOMER = ("silver", "customer")
SILVER_STORE = ("silver", "store")
SILVER_ITEM = ("silver", "item")
SILVER_SALES = ("silver", "store_sales")
DIM_CUSTOMER = ("gold", "dim_customer")
DIM_STORE = ("gold", "dim_store")
DIM_ITEM = ("gold", "dim_item")
FACT = ("gold", "fact_store_sales")

# The order tables are written in within a batch: silver, then dimensions, then the fact.
WRITE_ORDER = (SILVER_CUSTOMER, SILVER_STORE, SILVER_ITEM, SILVER_SALES, DIM_CUSTOMER, DIM_STORE, DIM_ITEM, FACT)

# The tables in parts whose new rows come dealt into those parts.
DEALT = (SILVER_CUSTOMER, SILVER_SALES, DIM_CUSTOMER, FACT)


@dataclass
class BatchResult:
    tables: dict[tuple[str, str], DataFrame] = field(default_factory=dict)
    # For growing tables, the new rows of the keys that may have changed, and the folder with those keys' marks.
    changed: dict[tuple[str, str], tuple[DataFrame, str]] = field(default_factory=dict)
    tick_orphans: DataFrame | None = None
    ticks: DataFrame | None = None  # the ticks (`_tick`) of each feed (`_feed`)
    moves: dict[tuple[str, str], Callable[[], DataFrame]] = field(default_factory=dict)  # what each tick takes out of a table and puts in


def tick_nets(
    changes: DataFrame, keys: tuple[str, ...], as_of: dt.datetime | None = None, columns: Sequence[str] | None = None
) -> DataFrame:
    """Net change per (tick, key), with `_tick`, its `_as_of` time and the given data columns (all by default).

    Ticks are UTC minutes of `_commit_ts`, unless the changes say in `_tick` where they take effect; a
    tick's changes take effect at the end of its minute.  With `as_of`, the whole input is one tick taking effect at `as_of`.
    """
    checked = validate_actions(changes)
    if as_of is None:
        ticked = checked if "_tick" in checked.columns else with_tick(checked)
    else:
        ticked = checked.withColumn("_tick", ts_literal(as_of))
    nets = net_changes(ticked, keys, by=["_tick"], columns=columns and (*columns, "_action"))
    if as_of is None:
        return nets.withColumn("_as_of", F.timestamp_add("MINUTE", F.lit(1), F.col("_tick")))
    return nets.withColumn("_as_of", ts_literal(as_of))


def _without(columns: dict[str, Column], *names: str) -> list[str]:
    return [n for n in columns if n not in names]


def _timeline(spark, key: str) -> DataFrame:
    return spark.createDataFrame([], f"{key} BIGINT, _tick TIMESTAMP_NTZ, live BOOLEAN")


def apply_changes(
    state: dict[tuple[str, str], DataFrame],
    feeds: dict[str, DataFrame],
    work: str,
    as_of: dt.datetime | None = None,
    reopened: dt.datetime | None = None,
    parts: dict[tuple[str, str], DataFrame] | None = None,
) -> BatchResult:
    """New states of the tables touched by one batch of changes (see the module docstring).

    `work` is a folder owned by this batch for its intermediate results.  `reopened` is a tick that was
    applied before and now gets late changes.  For tables stored in parts, `parts` may hold only the parts
    with the changed keys; the new state returned is then that of these parts.
    """
    own = state | (parts or {})
    spark = next(iter(state.values())).sparkSession
    pieces = piece_count(spark)

    def stage(df: DataFrame, name: str) -> DataFrame:
        return materialize(df, f"{work.rstrip('/')}/{name}")

    def merged(key: tuple[str, str], rows: DataFrame, others: DataFrame, feed: str) -> None:
        out.changed[key] = rows, f"{work.rstrip('/')}/{feed}_marks"
        out.tables[key] = rows.unionByName(others)

    out = BatchResult()
    timelines = {
        "customer_id": _timeline(spark, "customer_id"),
        "item_id": _timeline(spark, "item_id"),
        "store_id": _timeline(spark, "store_id"),
    }
    tick_sets: list[DataFrame] = []

    for feed, silver_key, dim_key, columns, compare, key in (
        ("customer_changes", SILVER_CUSTOMER, DIM_CUSTOMER, rules.silver_customer_columns(), rules.CUSTOMER_COMPARE, rules.CUSTOMER_KEY),
        ("store_changes", SILVER_STORE, DIM_STORE, rules.silver_store_columns(), rules.STORE_COMPARE, rules.STORE_KEY),
    ):
        if feed not in feeds:
            continue
        nets = tick_nets(feeds[feed], rules.FEED_KEYS[feed], as_of, rules.FEED_INPUTS.get(feed))
        changes = stage(project_changes(nets, columns, extra=["_as_of"]), f"{feed}_net")
        tick_sets.append(changes.select("_tick", F.lit(feed).alias("_feed")))
        before, dim = own[silver_key], own[dim_key]
        growing = silver_key in DEALT
        if growing:
            marks = stage(key_marks(changes, key), f"{feed}_marks")
            before, other_rows = split_by_marks(before, marks, key)
            dim, other_versions = split_by_marks(dim, marks, key)
        out.tables[silver_key] = soft_delete_upsert(before, changes, key, pieces=pieces if growing else None)
        events = stage(scd2_events(before, changes, key, compare, values=list(columns)), f"{feed}_events")
        again = None if reopened is None else reopened + dt.timedelta(minutes=1)
        out.tables[dim_key] = scd2_merge(dim, events, key, reopened=again)
        if growing:
            merged(silver_key, out.tables[silver_key], other_rows, feed)
            merged(dim_key, deal(out.tables[dim_key], key, pieces).drop("__piece"), other_versions, feed)
        out.moves[silver_key] = partial(soft_delete_moves, before, changes, key)
        out.moves[dim_key] = partial(version_moves, dim, events, key, reopened=again)
        timelines[key[0]] = (
            events.filter(F.col("__open")).groupBy(*key).agg(F.min("_tick").alias("_tick")).withColumn("live", F.lit(True))
        )

    if "item_changes" in feeds:
        nets = tick_nets(feeds["item_changes"], rules.FEED_KEYS["item_changes"], as_of, rules.FEED_INPUTS.get("item_changes"))
        changes = stage(project_changes(nets, rules.silver_item_columns()), "item_changes_net")
        tick_sets.append(changes.select("_tick", F.lit("item_changes").alias("_feed")))
        out.tables[SILVER_ITEM] = soft_delete_upsert(state[SILVER_ITEM], changes, rules.ITEM_KEY)
        out.tables[DIM_ITEM] = scd1_merge(state[DIM_ITEM], changes, rules.ITEM_KEY)
        out.moves[SILVER_ITEM] = partial(soft_delete_moves, state[SILVER_ITEM], changes, rules.ITEM_KEY)
        out.moves[DIM_ITEM] = partial(latest_row_moves, state[DIM_ITEM], changes, rules.ITEM_KEY)
        timelines["item_id"] = changes.select("item_id", "_tick", F.col("_live").alias("live"))

    if "store_sales_changes" in feeds:
        nets = tick_nets(feeds["store_sales_changes"], rules.FEED_KEYS["store_sales_changes"], as_of, rules.FEED_INPUTS.get("store_sales_changes"))
        changes = stage(project_changes(nets, rules.silver_sales_columns(), valid=rules.valid_sale()), "store_sales_changes_net")
        tick_sets.append(changes.select("_tick", F.lit("store_sales_changes").alias("_feed")))
        marks = stage(key_marks(changes, rules.SALE_KEY), "store_sales_changes_marks")
        sales, other_sales = split_by_marks(own[SILVER_SALES], marks, rules.SALE_KEY)
        facts, other_facts = split_by_marks(own[FACT], marks, rules.SALE_KEY)
        merged(SILVER_SALES, soft_delete_upsert(sales, changes, rules.SALE_KEY, pieces=pieces), other_sales, "store_sales_changes")
        fact_cols = rules.fact_columns_from_silver()
        flagged = changes.select("_tick", "_live", *[expr.alias(n) for n, expr in fact_cols.items()])
        for key, dim, flag in (
            ("customer_id", DIM_CUSTOMER, "__has_customer"),
            ("item_id", DIM_ITEM, "__has_item"),
            ("store_id", DIM_STORE, "__has_store"),
        ):
            flagged = presence_at_tick(flagged, key, "_tick", state[dim], key, timelines[key], flag)
        flagged = stage(flagged, "store_sales_checked")
        checks = ["__has_customer", "__has_item", "__has_store"]
        merged(FACT, fact_merge(facts, flagged, rules.SALE_KEY, checks=checks, pieces=pieces), other_facts, "store_sales_changes")
        out.moves[SILVER_SALES] = partial(soft_delete_moves, sales, changes, rules.SALE_KEY)
        out.moves[FACT] = partial(latest_row_moves, facts, flagged, rules.SALE_KEY, checks)
        out.tick_orphans = flagged.filter(
            F.col("_live") & ~(F.col("__has_customer") & F.col("__has_item") & F.col("__has_store"))
        ).select(
            F.col("_tick").alias("tick_start"),
            "ticket_number",
            "item_id",
            "customer_id",
            "store_id",
            (~F.col("__has_customer")).alias("missing_customer"),
            (~F.col("__has_item")).alias("missing_item"),
            (~F.col("__has_store")).alias("missing_store"),
        )

    if tick_sets:
        ticks = tick_sets[0]
        for t in tick_sets[1:]:
            ticks = ticks.unionByName(t)
        out.ticks = ticks.distinct()
    return out
