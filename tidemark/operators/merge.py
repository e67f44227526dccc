"""Merges that return a table's new state: soft-delete upsert, type 2 and type 1 dimensions, facts.

Every merge takes the table before a batch and the batch's *net changes per tick*: one row per
(tick, key), projected into the target's columns, with `_live` true when the net change is an
INSERT/UPDATE with a valid image.  Ticks are applied in time order with the same result as
applying them one by one, but in a single pass:

* the table meets the touched keys once: sales and soft deletes in one shuffle with the changes, which also
  deals the rows into the table's parts; dimensions in a join with one row per key;
* untouched rows pass through unchanged;
* the touched keys' new rows are computed from the per-key sequence of net changes with
  aggregations and windows partitioned by key.

No Parquet table supports MERGE here, so each merge returns a DataFrame that the caller writes
to a new folder; a table is never overwritten in place while it is being read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tidemark.functions.columns import ts_literal
from tidemark.operators.changes import live_flag


def project_changes(
    nets: DataFrame,
    mapping: dict[str, Column],
    valid: Column | None = None,
    tick: str = "_tick",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Project net changes (raw images) into target columns, keeping the tick and a `_live` flag."""
    return nets.select(
        F.col(tick),
        live_flag(valid).alias("_live"),
        *[F.col(c) for c in extra],
        *[expr.alias(name) for name, expr in mapping.items()],
    )


def _and_all(cols: Sequence[Column]) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & c
    return out


def _by_key(rows: DataFrame, keys: Sequence[str], pieces: int | None) -> tuple[DataFrame, WindowSpec]:
    """Rows and a window over each key; with `pieces`, keys are dealt into so many by the hash that also makes a table's parts.

    If that is a multiple of the parts, the rows of a piece lie in one part and can be written as they are.
    """
    if pieces is None:
        return rows, Window.partitionBy(*keys)
    return deal(rows, keys, pieces), Window.partitionBy("__piece", *keys)


def deal(rows: DataFrame, keys: Sequence[str], pieces: int) -> DataFrame:
    """Rows dealt by key into so many pieces, with the number of their `__piece`."""
    return rows.withColumn("__piece", F.pmod(F.xxhash64(*keys), F.lit(pieces))).repartition("__piece")


def soft_delete_upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    tick: str = "_tick",
    deleted: str = "is_deleted",
    pieces: int | None = None,
) -> DataFrame:
    """Apply projected net changes as soft-delete upserts, tick by tick.

    A live change replaces all rows of its key by the new image and clears the tombstone; a
    DELETE (or an invalid image) sets the tombstone on the key's rows and keeps their values; a
    DELETE of an absent key does nothing.  Over several ticks the key ends as its last change
    says, with the values of the last live image applied (or its rows from before the batch).
    `pieces` deals the result for a table in parts (see `_by_key`).
    """
    columns = [c for c in target.columns if c != deleted]
    images = changes.select(*columns, F.struct(tick).alias("__at"), F.col("_live").alias("__live"), F.lit(False).alias(deleted))
    rows, key = _by_key(target.unionByName(images, allowMissingColumns=True), keys, pieces)
    new, live = F.col("__at").isNotNull(), F.col("__live")
    rows = rows.withColumns(
        {"__last": F.max(F.when(new, F.struct("__at", "__live"))).over(key), "__image": F.max(F.when(live, F.col("__at"))).over(key)}
    )
    kept = rows.filter(F.when(new, live & (F.col("__at") == F.col("__image"))).otherwise(F.col("__image").isNull()))
    return kept.withColumn(deleted, F.coalesce(~F.col("__last.__live"), F.col(deleted))).select(*target.columns)


def scd2_events(
    before: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str],
    values: Sequence[str],
    tick: str = "_tick",
    as_of: str = "_as_of",
    deleted: str = "is_deleted",
) -> DataFrame:
    """The version events of a type 2 dimension, one row per (key, tick) where something happens.

    `before` is the source table (silver) before the batch: a key starts live when it has a row
    that is not deleted.  For each touched tick a key closes its current version when it was live
    and is now deleted or its `compare` columns changed (NULL equals NULL), and opens a version
    when it is now live and was not, or changed.  Rows carry `__close`, `__open`, the tick, its
    as-of time and the new `values` as a struct `__vals`.
    """
    touched = changes.select(*keys).distinct()
    start = before.join(touched, list(keys), "left_semi").select(
        *keys,
        F.lit(None).cast(changes.schema[tick].dataType).alias(tick),
        (~F.coalesce(F.col(deleted), F.lit(False))).alias("_live"),
        F.struct(*[F.col(c) for c in compare]).alias("__cmp"),
        F.lit(None).cast(changes.schema[as_of].dataType).alias(as_of),
    )
    steps = changes.select(
        *keys,
        F.col(tick),
        F.col("_live"),
        F.struct(*[F.col(c) for c in compare]).alias("__cmp"),
        F.col(as_of),
        F.struct(*[F.col(c) for c in values]).alias("__vals"),
    )
    timeline = steps.unionByName(start, allowMissingColumns=True)
    w = Window.partitionBy(*keys).orderBy(F.col(tick).asc_nulls_first())
    prev_live = F.coalesce(F.lag("_live").over(w), F.lit(False))
    prev_cmp = F.lag("__cmp").over(w)
    same = _and_all([F.col(f"__cmp.{c}").eqNullSafe(prev_cmp[c]) for c in compare])
    flagged = timeline.select(
        "*",
        prev_live.alias("__prev_live"),
        same.alias("__same"),
    )
    close = F.col("__prev_live") & (~F.col("_live") | ~F.col("__same"))
    opened = F.col("_live") & (~F.col("__prev_live") | ~F.col("__same"))
    return flagged.filter(F.col(tick).isNotNull()).select(
        *keys, F.col(tick), F.col(as_of), close.alias("__close"), opened.alias("__open"), "__vals"
    ).filter(F.col("__close") | F.col("__open"))


def scd2_merge(
    dim: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    tick: str = "_tick",
    as_of: str = "_as_of",
    from_col: str = "from_dt",
    to_col: str = "to_dt",
    flag_col: str = "current_flag",
    reopened: dt.datetime | None = None,
) -> DataFrame:
    """Apply `scd2_events` to a type 2 dimension.

    The current version of a key whose first event closes is closed at that event's as-of time;
    each opening event adds a version from its as-of time to the next event's (or open-ended and
    current).  History rows are kept as they are.  `reopened` is the as-of time of a tick that is applied
    again for late changes: a version that opened at that time and that they replace goes.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(tick).asc())
    nxt = F.lead(as_of).over(w)
    value_cols = [c for c in dim.columns if c not in (from_col, to_col, flag_col)]
    ordered = events.select("*", nxt.alias("__next"), F.row_number().over(w).alias("__n"))
    new_versions = ordered.filter(F.col("__open")).select(
        *[F.col(f"__vals.{c}").alias(c) for c in value_cols],
        F.col(as_of).alias(from_col),
        F.col("__next").alias(to_col),
        F.col("__next").isNull().alias(flag_col),
    )
    closes = ordered.filter((F.col("__n") == 1) & F.col("__close")).select(*keys, F.col(as_of).alias("__close_at"))
    joined = dim.join(closes, list(keys), "left")
    closing = F.col(flag_col) & F.col("__close_at").isNotNull()
    if reopened is not None:
        undone = closing & (F.col(from_col) == ts_literal(reopened)) & (F.col("__close_at") == ts_literal(reopened))
        joined = joined.filter(~F.coalesce(undone, F.lit(False)))
    updated = joined.select(
        *[
            F.when(closing, F.col("__close_at")).otherwise(F.col(c)).alias(c)
            if c == to_col
            else (F.when(closing, F.lit(False)).otherwise(F.col(c)).alias(c) if c == flag_col else F.col(c))
            for c in dim.columns
        ]
    )
    return updated.unionByName(new_versions.select(*dim.columns))


def scd1_merge(dim: DataFrame, changes: DataFrame, keys: Sequence[str], tick: str = "_tick") -> DataFrame:
    """Type 1: each touched key ends with its last live image, or is removed when it ends deleted."""
    columns = dim.columns
    last = changes.groupBy(*keys).agg(
        F.max(F.struct(F.col(tick), F.col("_live"), F.struct(*columns).alias("row"))).alias("__last")
    )
    live_rows = last.filter(F.col("__last._live")).select(*[F.col(f"__last.row.{c}").alias(c) for c in columns])
    untouched = dim.join(last.select(*keys), list(keys), "left_anti")
    return untouched.unionByName(live_rows)


def fact_merge(
    fact: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    checks: Sequence[str] = (),
    tick: str = "_tick",
    pieces: int | None = None,
) -> DataFrame:
    """Upsert a fact: a touched key's rows are replaced by one row from its last change when that
    change is live and passes every check column (such as dimension keys present at that tick),
    else removed.  Rows of untouched keys stay, whatever happens to their dimensions later.
    `pieces` deals the result for a table in parts (see `_by_key`).
    """
    columns = fact.columns
    keep = _and_all([F.col("_live"), *[F.coalesce(F.col(c), F.lit(False)) for c in checks]])
    images = changes.select(*columns, F.struct(tick).alias("__at"), keep.alias("__keep"))
    rows, key = _by_key(fact.unionByName(images, allowMissingColumns=True), keys, pieces)
    rows = rows.withColumn("__last", F.max("__at").over(key))
    kept = F.when(F.col("__at").isNotNull(), F.col("__keep") & (F.col("__at") == F.col("__last"))).otherwise(F.col("__last").isNull())
    return rows.filter(kept).select(*columns)


def presence_at_tick(
    rows: DataFrame,
    row_key: str,
    tick: str,
    dim_before: DataFrame,
    dim_key: str,
    timeline: DataFrame,
    flag: str,
) -> DataFrame:
    """Add `flag`: whether `row_key` exists in a dimension right after the row's tick.

    `timeline` holds (dim_key, tick, live) transitions of the batch; the state after tick j is
    the last transition at or before j, else membership of `dim_before`.  Each dimension key
    referred to by the rows becomes one row with its sorted transitions, so the join never
    multiplies rows; transitions are bounded by the ticks of one batch.
    """
    k = "__pk"
    wanted = rows.select(F.col(row_key).alias(k)).where(F.col(k).isNotNull()).distinct()
    before = (
        dim_before.select(F.col(dim_key).alias(k))
        .join(wanted, k, "left_semi")
        .distinct()
        .withColumn("__before", F.lit(True))
    )
    tl = (
        timeline.select(F.col(dim_key).alias(k), F.col(tick).alias("t"), F.col("live").alias("l"))
        .join(wanted, k, "left_semi")
        .groupBy(k)
        .agg(F.collect_list(F.struct("t", "l")).alias("__tl"))
    )
    info = before.join(tl, k, "full")
    joined = rows.join(info, F.col(row_key) == F.col(k), "left")
    last = F.array_max(F.filter(F.col("__tl"), lambda x: x["t"] <= F.col(tick)))
    value = F.when(F.col(row_key).isNull(), F.lit(False)).otherwise(
        F.coalesce(last["l"], F.col("__before"), F.lit(False))
    )
    return joined.withColumn(flag, value).drop(k, "__before", "__tl")


def match_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], where: Column | None = None, flag: str = "_matched"
) -> DataFrame:
    """Tag each change with whether its key exists in the target (optionally among rows passing
    `where`, such as current versions only).  NULL keys never match; rows never multiply."""
    rows = target if where is None else target.filter(where)
    present = rows.select(*keys).distinct().withColumn(flag, F.lit(True))
    tagged = changes.join(present, list(keys), "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return tagged.select(*changes.columns, flag)


def merge_into(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    matched: Sequence[tuple[Column | None, str, dict[str, Column] | None]] = (),
    not_matched: Sequence[tuple[Column | None, dict[str, Column]]] = (),
) -> DataFrame:
    """A conditional MERGE returning the target's new rows.

    `matched` clauses are (condition, 'update' or 'delete', new values) and `not_matched` clauses
    are (condition, values to insert); conditions and values may refer to `t.<col>` (target) and
    `s.<col>` (source), a None condition is always true, and the first true clause wins.  Matched
    rows with no true clause and unmatched target rows are kept; unmatched source rows with no
    true clause are dropped.  Duplicate source keys fail the job, as an ambiguous MERGE does.
    The target streams through one left join with the source (one row per key).
    """
    columns = target.columns
    w = Window.partitionBy(*keys)
    checked = (
        source.withColumn("__n", F.count(F.lit(1)).over(w))
        .filter(F.when(F.col("__n") > 1, F.raise_error(F.lit("merge source has duplicate keys"))).isNull())
        .drop("__n")
        .withColumn("__in_source", F.lit(True))
    )
    t, s = target.alias("t"), checked.alias("s")
    on = _and_all([F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys])
    joined = t.join(s, on, "left")
    is_matched = F.col("s.__in_source").isNotNull()
    clause = F.lit(-1)
    for i, (cond, _, _) in reversed(list(enumerate(matched))):
        clause = F.when(is_matched & (F.lit(True) if cond is None else F.coalesce(cond, F.lit(False))), F.lit(i)).otherwise(clause)
    picked = joined.withColumn("__clause", clause)
    deletes = [i for i, (_, action, _) in enumerate(matched) if action == "delete"]
    kept = picked.filter(~F.col("__clause").isin(deletes)) if deletes else picked
    out_cols = []
    for c in columns:
        value = F.col(f"t.{c}")
        for i, (_, action, values) in enumerate(matched):
            if action == "update" and values and c in values:
                value = F.when(F.col("__clause") == i, values[c]).otherwise(value)
        out_cols.append(value.alias(c))
    updated = kept.select(*out_cols)
    if not not_matched:
        return updated
    fresh = s.join(target.alias("t"), on, "left_anti")
    ins_clause = F.lit(-1)
    for i, (cond, _) in reversed(list(enumerate(not_matched))):
        ins_clause = F.when(F.lit(True) if cond is None else F.coalesce(cond, F.lit(False)), F.lit(i)).otherwise(ins_clause)
    fresh = fresh.withColumn("__clause", ins_clause).filter(F.col("__clause") >= 0)
    ins_cols = []
    for c in columns:
        value = F.lit(None).cast(target.schema[c].dataType)
        for i, (_, values) in enumerate(not_matched):
            if c in values:
                value = F.when(F.col("__clause") == i, values[c].cast(target.schema[c].dataType)).otherwise(value)
        ins_cols.append(value.alias(c))
    return updated.unionByName(fresh.select(*ins_cols))
