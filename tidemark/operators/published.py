"""What each tick changes in a table, as whole rows, for systems that follow the warehouse.

Each `*_moves` function belongs to one merge and takes the same table and changes.  It returns the rows
that the merge takes out (`_n` is -1) and puts in (`_n` is 1) at each tick, with the table's columns.  All
ticks are worked out in one pass, by windows over each key's rows and changes, which are shuffled once.  `publish_moves` then drops what a tick takes out and puts back unchanged.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tidemark.functions.columns import ts_literal
from tidemark.operators.changes import net_rows


def _each(df: DataFrame, keys: Sequence[str], columns: Sequence[str], tick: str, *moves: Column) -> DataFrame:
    """One row per non-null move, a struct of the tick, the sign `_n` and the table's row.

    The keys are passed on as they are, so that Spark knows that the rows still lie where their keys' changes do.
    """
    moved = df.select(*keys, F.explode(F.filter(F.array(*moves), lambda m: m.isNotNull())).alias("m"))
    return moved.select(F.col("m.tick").alias(tick), "m._n", *[c if c in keys else F.col(f"m.row.{c}").alias(c) for c in columns])


def _together(before: DataFrame, changes: DataFrame, keys: Sequence[str], tick: str) -> tuple[DataFrame, WindowSpec, WindowSpec]:
    """Rows from before the batch and changes (those have an `__at`), and windows over each key's rows: in time order, and whole."""
    rows = before.unionByName(changes.withColumn("__at", F.col(tick)), allowMissingColumns=True)
    return rows, Window.partitionBy(*keys).orderBy("__at"), Window.partitionBy(*keys)


def _move(tick: Column, n: int, row: Column) -> Column:
    return F.struct(tick.alias("tick"), F.lit(n).alias("_n"), row.alias("row"))


def _row(columns: Sequence[str], of: str | None = None, **values: Column) -> Column:
    """A table's row, from the columns or from a struct of them, with some values replaced."""
    return F.struct(*[values.get(c, F.col(f"{of}.{c}" if of else c)).alias(c) for c in columns])


def soft_delete_moves(before: DataFrame, changes: DataFrame, keys: Sequence[str], tick: str = "_tick", deleted: str = "is_deleted") -> DataFrame:
    """The moves of `soft_delete_upsert`."""
    columns = before.columns
    values = [c for c in columns if c != deleted]
    rows, w, key = _together(before, changes.select(*values, tick, "_live"), keys, tick)
    live = F.col("_live")
    rows = rows.withColumns(
        {
            "__new": F.last(F.when(live, F.struct(*values)), ignorenulls=True).over(w),
            "__first": F.min("__at").over(key),
            "__image": F.min(F.when(live, F.col("__at"))).over(key),
        }
    )
    rows = rows.withColumns({"__old": F.lag("__new").over(w), "__was_live": F.lag("_live").over(w)})
    # Rows from before the batch get a tombstone at the first tick, unless that brings a new image, and go with the first image.
    at, first, new = F.col("__at"), F.col("__first"), F.col("__image")
    started = at.isNull() & first.isNotNull()
    tombstone = _row(columns, **{deleted: F.lit(True)})
    return _each(
        rows,
        keys,
        columns,
        tick,
        F.when(started, _move(first, -1, _row(columns))),
        F.when(started & (new.isNull() | (new > first)), _move(first, 1, tombstone)),
        F.when(started & (new > first), _move(new, -1, tombstone)),
        F.when(at.isNotNull() & F.col("__new").isNotNull(), _move(at, 1, _row(columns, "__new", **{deleted: ~live}))),
        F.when(at.isNotNull() & F.col("__old").isNotNull(), _move(at, -1, _row(columns, "__old", **{deleted: ~F.col("__was_live")}))),
    )


def latest_row_moves(before: DataFrame, changes: DataFrame, keys: Sequence[str], checks: Sequence[str] = (), tick: str = "_tick") -> DataFrame:
    """The moves of `scd1_merge` and, with its `checks`, of `fact_merge`."""
    columns = before.columns
    keep = F.col("_live")
    for c in checks:
        keep = keep & F.coalesce(F.col(c), F.lit(False))
    steps = changes.select(*keys, tick, F.when(keep, F.struct(*columns)).alias("__new"))
    rows, w, key = _together(before, steps, keys, tick)
    rows = rows.withColumns({"__old": F.lag("__new").over(w), "__first": F.min("__at").over(key)})
    at, first = F.col("__at"), F.col("__first")
    return _each(
        rows,
        keys,
        columns,
        tick,
        F.when(at.isNull() & first.isNotNull(), _move(first, -1, _row(columns))),
        F.when(F.col("__new").isNotNull(), _move(at, 1, _row(columns, "__new"))),
        F.when(F.col("__old").isNotNull(), _move(at, -1, _row(columns, "__old"))),
    )


def version_moves(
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
    """The moves of `scd2_merge`: a version that closes goes out open and comes back closed."""
    columns = dim.columns
    steps = events.select(*keys, tick, as_of, "__close", "__open", "__vals")
    rows, w, key = _together(dim.filter(flag_col), steps, keys, tick)
    at, until = F.col("__at"), F.col(as_of)
    rows = rows.withColumns(
        {
            "__old": F.lag(F.when(F.col("__open"), F.struct("__vals", until.alias("since")))).over(w),
            "__first": F.min(F.when(at.isNotNull(), F.struct("__at", until.alias("until"), "__close"))).over(key),
        }
    )
    no_end = F.lit(None).cast(dim.schema[to_col].dataType)

    def version(vals: str, since: Column, until: Column) -> Column:
        return _row(columns, vals, **{from_col: since, to_col: until, flag_col: until.isNull()})

    old, since = F.col("__old").isNotNull(), F.col("__old.since")
    closes = at.isNull() & F.coalesce(F.col("__first.__close"), F.lit(False))
    first, close_at = F.col("__first.__at"), F.col("__first.until")
    undone = F.lit(False)
    if reopened is not None:
        again = ts_literal(reopened)
        undone = F.coalesce((F.col(from_col) == again) & (close_at == again), F.lit(False))
    closed = _row(columns, **{to_col: close_at, flag_col: F.lit(False)})
    return _each(
        rows,
        keys,
        columns,
        tick,
        F.when(closes, _move(first, -1, _row(columns))),
        F.when(closes & ~undone, _move(first, 1, closed)),
        F.when(F.col("__open"), _move(at, 1, version("__vals", until, no_end))),
        F.when(old, _move(at, -1, version("__old.__vals", since, no_end))),
        F.when(old, _move(at, 1, version("__old.__vals", since, until))),
    )


def publish_moves(moves: DataFrame, tick: str = "_tick") -> DataFrame:
    """The rows that a table lost (`_action` is DELETE) and gained (INSERT) at each `tick_start`.

    Whole rows are compared and NULL equals NULL: what a tick takes out and puts back the same isn't published.
    """
    return net_rows(moves.withColumnRenamed(tick, "tick_start"), "_n", "_action", ("INSERT", "DELETE"))
