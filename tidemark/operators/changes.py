"""Change data: validation, net change per key and tick, and snapshot differences.

A changelog is a table's columns plus `_action` ('INSERT', 'DELETE' or 'UPDATE', the latter
carrying a new image), `_is_update` (true on both rows of an update pair) and `_seq` (the order of
changes; both rows of a pair share it, the DELETE first).  An update is a DELETE of the old image
and an INSERT of the new one, so a key change deletes one key and inserts another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import minute_tick

ACTIONS = ("INSERT", "DELETE", "UPDATE")
METADATA = ("_action", "_is_update", "_seq", "_commit_ts")

# How many marks changed keys share; the marks are broadcast, as at most a million rows of 64 each.
MARKS = 2**26
KEY_MARKS = "__word BIGINT, __marks BIGINT"


def validate_actions(changes: DataFrame) -> DataFrame:
    """Fail the job on an `_action` other than INSERT, DELETE or UPDATE (exact, upper case)."""
    checked = F.when(F.col("_action").isin(*ACTIONS), F.col("_action")).otherwise(
        F.raise_error(F.concat(F.lit("unknown change action: "), F.coalesce(F.col("_action"), F.lit("NULL"))))
    )
    return changes.withColumn("_action", checked.cast("string"))


def with_tick(changes: DataFrame, ts_col: str = "_commit_ts", name: str = "_tick") -> DataFrame:
    """Tag each change with its tick: the UTC minute of its commit time."""
    return changes.withColumn(name, minute_tick(ts_col))


def change_rank() -> Column:
    """Orders the changes of one key: by `_seq`, and at equal `_seq` a DELETE before any other."""
    return F.struct("_seq", (F.col("_action") != F.lit("DELETE")).alias("up"))


def _ends(columns: Sequence[str], kept: Sequence[str] | None = None) -> tuple[Column, Column]:
    """What finds a key's last change (its `kept` columns), and whether another one ties with it: both are aggregated by `max`."""
    live = F.col("_action") != F.lit("DELETE")
    # The hash skips NULLs, so where they stand is hashed as well.
    h = F.xxhash64(*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns])
    top = F.struct(F.col("_seq"), live.alias("up"), h.alias("h"), F.struct(*(kept or columns)).alias("row"))
    return top.alias("__top"), F.struct(F.col("_seq"), live.alias("up"), F.bitwise_not(h).alias("nh")).alias("__low")


def _tied() -> Column:
    """Two different INSERT or UPDATE rows share the highest `_seq`."""
    return (
        F.col("__top.up")
        & F.col("__low.up")
        & (F.col("__low._seq") == F.col("__top._seq"))
        & (F.bitwise_not(F.col("__low.nh")) != F.col("__top.h"))
    )


def reject_reasons(changes: DataFrame, keys: Sequence[str], by: Sequence[str] = ("_tick",)) -> DataFrame:
    """`changes` with `_reason`: why a row can't be applied, NULL if it can.

    The first that holds counts: `unknown_action`; `null_key`, a key column is NULL; `conflict`, two
    different INSERT or UPDATE rows share the highest `_seq` of the row's key (and `by` group).  A
    conflict rejects every change of its key and group.
    """
    known = F.coalesce(F.col("_action").isin(*ACTIONS), F.lit(False))
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    top, low = _ends([c for c in changes.columns if c not in by])
    group = [*keys, *by]
    ends = changes.filter(known & keyed).select(*group, top, low)
    tied = ends.groupBy(*group).agg(F.max("__top").alias("__top"), F.max("__low").alias("__low")).filter(_tied())
    marked = changes.join(tied.select(*group, F.lit(True).alias("__tied")), group, "left")
    reason = F.when(~known, "unknown_action").when(~keyed, "null_key").when(F.col("__tied"), "conflict")
    return marked.select(*changes.columns, reason.alias("_reason"))


def late_deliveries(deliveries: DataFrame, keys: Sequence[str], table: str = "table_name", file: str = "file_no") -> DataFrame:
    """Changes that came after their minute was applied, with `superseded` and `placed_tick`.

    Each `file` is one batch, applied in ascending order.  A change is late if an earlier file held one
    of any table with the same minute or a later one.  It is superseded, and changes nothing, if a file
    up to its own held a newer change of its key; else it takes effect in `placed_tick`, the newest
    minute that had come by then.  Copies count once, in their first file.
    """
    columns = [c for c in deliveries.columns if c != file]
    changes = deliveries.groupBy(*columns).agg(F.min(file).alias(file))
    changes = with_tick(changes)
    # One row for each file: a running maximum over them is short work.
    files = changes.groupBy(file).agg(F.max("_tick").alias("__newest"))
    order = Window.orderBy(file)
    files = files.select(
        file,
        F.max("__newest").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("__before"),
        F.max("__newest").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("__now"),
    )
    same_key = Window.partitionBy(table, *keys).orderBy(file).rangeBetween(Window.unboundedPreceding, 0)
    ranked = changes.withColumn("__last", F.max(change_rank()).over(same_key))
    late = ranked.join(files, file).filter(F.col("_tick") <= F.col("__before"))
    superseded = F.col("__last") > change_rank()
    return late.select(
        file, *columns, superseded.alias("superseded"), F.when(~superseded, F.col("__now")).alias("placed_tick")
    )


def net_changes(
    changes: DataFrame, keys: Sequence[str], by: Sequence[str] = (), columns: Sequence[str] | None = None
) -> DataFrame:
    """Reduce changes to one net change per key (and per `by` group, such as a tick).

    The net change is the row with the highest `_seq`; at equal `_seq` an INSERT or UPDATE ranks
    above a DELETE.  Rows with a NULL key are ignored and identical rows count once.  When two
    different INSERT/UPDATE rows of one key tie at the top, the job fails.  `columns` names those that
    are wanted, all by default; whole rows are compared in any case, but the others aren't shuffled.

    Planned as one hash-partitioned aggregation with map-side partial aggregation, so repeated
    changes of a hot key are combined before the shuffle.
    """
    data_cols = [c for c in changes.columns if c not in by]
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    ranked = changes.filter(cond).select(*[F.col(c) for c in by], *[F.col(c) for c in keys if c not in by], *_ends(data_cols, columns))
    group = [*by, *[k for k in keys if k not in by]]
    agg = ranked.groupBy(*group).agg(F.max("__top").alias("__top"), F.max("__low").alias("__low"))
    checked = agg.filter(
        F.when(
            _tied(),
            F.raise_error(
                F.concat(
                    F.lit("two different INSERT/UPDATE changes of one key share the highest _seq: "),
                    F.to_json(F.struct(*[F.col(k) for k in keys])),
                )
            ),
        ).isNull()
    )
    return checked.select(*[F.col(c) for c in by], *[F.col(f"__top.row.{c}").alias(c) for c in columns or data_cols])


def snapshot_diff(old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """The changelog that turns snapshot `old` into `new`.

    A key only in `new` gives an INSERT of its new image, a key only in `old` a DELETE of its old
    image, both with `_is_update` false.  A key in both whose compared columns differ (NULL equals
    NULL) gives a DELETE of the old image and an INSERT of the new one, both with `_is_update`
    true.  Keys must be unique in each snapshot.  Planned as one full outer join on the keys.
    """
    cols = list(columns or old.columns)
    values = [c for c in cols if c not in keys]
    o = old.select(*keys, F.struct(*[F.col(c) for c in cols]).alias("__old"))
    n = new.select(*keys, F.struct(*[F.col(c) for c in cols]).alias("__new"))
    j = o.join(n, list(keys), "full")
    in_old = F.col("__old").isNotNull()
    in_new = F.col("__new").isNotNull()
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"__old.{c}").eqNullSafe(F.col(f"__new.{c}"))
    changed = in_old & in_new & ~same
    events = F.array(
        F.when(in_old & (~in_new | changed), F.struct(F.lit("DELETE").alias("a"), changed.alias("u"), F.col("__old").alias("img"))),
        F.when(in_new & (~in_old | changed), F.struct(F.lit("INSERT").alias("a"), changed.alias("u"), F.col("__new").alias("img"))),
    )
    exploded = j.select(F.explode(events).alias("e")).filter(F.col("e").isNotNull())
    return exploded.select(
        *[F.col(f"e.img.{c}").alias(c) for c in cols],
        F.col("e.a").alias("_action"),
        F.col("e.u").alias("_is_update"),
    )


def surplus_rows(left: DataFrame, right: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows that one of two tables with the same columns holds more often, as often as the difference.

    `found_in` says which table, by its name in `names`.  Whole rows are compared, and NULL equals
    NULL.  Planned as one aggregation over both tables, so each is read and shuffled once.
    """
    both = left.withColumn("__n", F.lit(1)).unionByName(right.withColumn("__n", F.lit(-1)))
    return net_rows(both, "__n", "found_in", names)


def net_rows(rows: DataFrame, sign: str, label: str, names: Sequence[str]) -> DataFrame:
    """Rows whose signs (1 or -1) don't cancel out, as often as their sum; `label` is the first name for positive sums."""
    columns = [c for c in rows.columns if c != sign]
    counts = rows.groupBy(*columns).agg(F.sum(sign).alias("__sum")).filter(F.col("__sum") != 0)
    name = F.when(F.col("__sum") > 0, names[0]).otherwise(names[1]).alias(label)
    copies = F.explode(F.sequence(F.lit(1), F.abs("__sum")))
    return counts.select(name, *columns, copies.alias("__copy")).drop("__copy")


def _mark(keys: Sequence[str]) -> tuple[Column, Column]:
    """The mark of a key: a word of 64 marks and the place in it."""
    mark = F.pmod(F.xxhash64(*keys), F.lit(MARKS))
    return F.floor(mark / 64), (mark % 64).cast("int")


def key_marks(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The marks that the keys of `changes` set, for `split_by_marks`."""
    word, place = _mark(keys)
    return changes.groupBy(word.alias("__word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), place)).alias("__marks"))


def split_by_marks(table: DataFrame, marks: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of a table that may have a changed key, and the rest, which has none.

    Every row with a changed key is in the first part, with a few whose keys share a mark.  Telling them
    apart shuffles nothing, so a merge can shuffle the first part alone.
    """
    word, place = _mark(keys)
    marked = table.join(F.broadcast(marks), word == F.col("__word"), "left")
    near = F.coalesce(F.getbit("__marks", place) == 1, F.lit(False))
    return marked.filter(near).select(*table.columns), marked.filter(~near).select(*table.columns)


def apply_net_changes(old: DataFrame, net: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """A snapshot changed by one net change per key: DELETE removes the key, else the image replaces or adds it."""
    touched = net.select(*keys)
    kept = old.join(touched, list(keys), "left_anti").select(*columns)
    upserts = net.filter(F.col("_action") != F.lit("DELETE")).select(*columns)
    return kept.unionByName(upserts)


def live_flag(valid: Column | None = None) -> Column:
    """True for an INSERT/UPDATE net change whose image is valid; DELETEs and invalid images are not live."""
    up = F.col("_action") != F.lit("DELETE")
    return up if valid is None else (up & valid)
