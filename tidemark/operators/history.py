"""Reading type 2 dimensions: versions valid at a moment, versions valid at each fact's time,
and checks of the version rules."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import ts_literal

FAR_PAST = dt.datetime(1, 1, 1)
FAR_FUTURE = dt.datetime(9999, 12, 31, 23, 59, 59)


def _ts(value: dt.datetime | str | Column) -> Column:
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, str):
        return F.lit(value).cast("timestamp_ntz")
    return ts_literal(value)


def valid_at(from_col: str, to_col: str, at: Column) -> Column:
    """[from, to) contains `at`; a NULL from has no lower bound and a NULL to no upper bound."""
    lower = F.col(from_col).isNull() | (F.col(from_col) <= at)
    upper = F.col(to_col).isNull() | (at < F.col(to_col))
    return at.isNotNull() & lower & upper


def as_of(dim: DataFrame, at: dt.datetime | str | Column, from_col: str = "from_dt", to_col: str = "to_dt") -> DataFrame:
    """The versions valid at one moment: a filter that Parquet can partly evaluate at the scan."""
    return dim.filter(valid_at(from_col, to_col, _ts(at)))


def version_at(
    facts: DataFrame,
    versions: DataFrame,
    fact_key: str,
    version_key: str,
    fact_ts: str,
    columns: Mapping[str, str],
    from_col: str = "from_dt",
    to_col: str = "to_dt",
) -> DataFrame:
    """Attach, to each fact row, columns of the version of its key valid at the fact's time.

    A left equi-join on the key with the interval as an extra condition: rows never multiply
    because versions of a key do not overlap, and a fact with a NULL time or no valid version
    gets NULLs.

    Facts of a hot key may fill a partition many times over; adaptive execution splits it, as the
    facts are the side that a left join streams.
    """
    k, f, t = "__vk", "__vfrom", "__vto"
    right = versions.select(
        F.col(version_key).alias(k),
        F.col(from_col).alias(f),
        F.col(to_col).alias(t),
        *[F.col(src).alias(name) for name, src in columns.items()],
    )
    ts = F.col(fact_ts)
    cond = (
        (F.col(fact_key) == F.col(k))
        & ts.isNotNull()
        & (F.col(f).isNull() | (F.col(f) <= ts))
        & (F.col(t).isNull() | (ts < F.col(t)))
    )
    return facts.join(right, cond, "left").drop(k, f, t)


def integrity_violations(
    dim: DataFrame,
    key: str,
    name: str,
    from_col: str = "from_dt",
    to_col: str = "to_dt",
    flag_col: str = "current_flag",
) -> DataFrame:
    """Keys that break the version rules, one row per (dimension, key_id, problem).

    many_current: more than one current row.  overlap: two versions' [from, to) intervals meet
    (NULL from = minus infinity, NULL to = plus infinity; empty intervals meet nothing).
    flag_mismatch: an open row that is not current, or a closed row that is.
    """
    lo = F.coalesce(F.col(from_col), ts_literal(FAR_PAST))
    hi = F.coalesce(F.col(to_col), ts_literal(FAR_FUTURE))
    rows = dim.select(F.col(key).alias("key_id"), lo.alias("__lo"), hi.alias("__hi"), F.col(to_col).alias("__to"), F.col(flag_col).alias("__flag"))
    w = Window.partitionBy("key_id").orderBy("__lo", "__hi").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.filter(F.col("__lo") < F.col("__hi")).select(
        "key_id", (F.col("__lo") < F.max("__hi").over(w)).alias("__overlap")
    )
    overlap = spans.filter(F.col("__overlap")).select("key_id", F.lit("overlap").alias("problem"))
    many = (
        rows.filter(F.col("__flag"))
        .groupBy("key_id")
        .agg(F.count(F.lit(1)).alias("__n"))
        .filter(F.col("__n") > 1)
        .select("key_id", F.lit("many_current").alias("problem"))
    )
    mismatch = rows.filter(
        (F.col("__to").isNull() & ~F.coalesce(F.col("__flag"), F.lit(False)))
        | (F.col("__to").isNotNull() & F.coalesce(F.col("__flag"), F.lit(False)))
    ).select("key_id", F.lit("flag_mismatch").alias("problem"))
    return (
        overlap.unionByName(many)
        .unionByName(mismatch)
        .distinct()
        .select(F.lit(name).alias("dimension"), F.col("key_id").cast("bigint").alias("key_id"), "problem")
    )


def current_rows(dim: DataFrame, flag_col: str = "current_flag") -> DataFrame:
    return dim.filter(F.col(flag_col))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
