"""Projections, filters, lookups, semi joins, counts and ordered reads.

These are thin, declarative compositions of DataFrame operations; Catalyst pushes the filters
and column selections down to the Parquet scans and picks the join strategies.  No join here
forces a broadcast: lookups rely on Spark's size-checked automatic broadcast (static estimate
and, with adaptive execution, the measured size at run time), and fall back to a shuffle join
when a side is larger than the threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import materialize


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project_rename(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Select and rename: each output name maps to a source column name or an expression."""
    return df.select([_col(src).alias(name) for name, src in mapping.items()])


def require_keys(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows with a NULL in any key column."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def keep_valid(df: DataFrame, not_null: Sequence[str] = (), positive: Sequence[str] = ()) -> DataFrame:
    """Keep rows whose `not_null` columns are set and whose `positive` columns are > 0 (NULL fails)."""
    return df.filter(validity(not_null, positive))


def validity(not_null: Sequence[str] = (), positive: Sequence[str] = ()) -> Column:
    """The condition of `keep_valid` as a column that is never NULL."""
    cond = F.lit(True)
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    for c in positive:
        cond = cond & F.coalesce(F.col(c) > 0, F.lit(False))
    return cond


def lookup_keys(df: DataFrame, col: str, values: Iterable[int | str]) -> DataFrame:
    """Rows whose `col` equals one of `values`; NULL never matches and repeats change nothing."""
    distinct = sorted(set(values))
    return df.filter(F.col(col).isin(distinct))


def filter_ilike(
    df: DataFrame,
    col: str,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
) -> DataFrame:
    """Case-insensitive LIKE: `%` is any run and `_` one character; patterns OR'ed, then AND'ed."""
    cond = F.lit(True)
    if any_of:
        alt = F.lit(False)
        for p in any_of:
            alt = alt | F.col(col).ilike(p)
        cond = cond & alt
    for p in all_of:
        cond = cond & F.col(col).ilike(p)
    return df.filter(cond)


def lookup_join(
    df: DataFrame,
    dim: DataFrame,
    left_key: str,
    right_key: str,
    columns: Mapping[str, Column | str],
) -> DataFrame:
    """Left join that turns a key into values from a dimension with unique keys; misses give NULL.

    `columns` maps output names to dimension columns or expressions over them.
    """
    tag = f"__lk_{left_key}"
    right = dim.select(F.col(right_key).alias(tag), *[_col(c).alias(n) for n, c in columns.items()])
    return df.join(right, F.col(left_key) == F.col(tag), "left").drop(tag)


def cohort_join(facts: DataFrame, cohort: DataFrame, fact_key: str, cohort_key: str) -> DataFrame:
    """Keep the fact rows whose key is in the cohort; NULL never matches, rows never multiply."""
    keys = cohort.select(F.col(cohort_key).alias(fact_key))
    return facts.join(keys, fact_key, "left_semi").select(*facts.columns)


def star_join(fact: DataFrame, dims: Sequence[tuple[str, DataFrame, str]], work: str | None = None) -> DataFrame:
    """Keep fact rows whose keys all exist in their dimensions, taking no dimension columns.

    `dims` holds (fact column, dimension, dimension column).  Semi joins never fan a fact row out
    over several versions of one key.  With a folder `work`, the keys that a dimension lacks are written
    there first.  They are few as a rule; Spark then sees their size and leaves the facts unshuffled.
    """
    out = fact
    for fact_col, dim, dim_col in dims:
        known = dim.select(F.col(dim_col).alias(fact_col))
        if work is None:
            out = out.join(known, fact_col, "left_semi")
            continue
        keyed = F.col(fact_col).isNotNull()
        missing = fact.select(fact_col).filter(keyed).distinct().join(known, fact_col, "left_anti")
        out = out.filter(keyed).join(materialize(missing, f"{work}/missing_{fact_col}"), fact_col, "left_anti")
    return out.select(*fact.columns)


def key_presence(
    df: DataFrame, dims: Sequence[tuple[str, DataFrame, str, str]]
) -> DataFrame:
    """Add one boolean per dimension: true when the row's key exists in that dimension.

    `dims` holds (fact column, dimension, dimension column, flag name).  Each dimension is first
    reduced to the distinct keys that the rows refer to, so the join never multiplies rows.
    """
    out = df
    for fact_col, dim, dim_col, flag in dims:
        wanted = df.select(F.col(fact_col).alias(dim_col)).where(F.col(dim_col).isNotNull()).distinct()
        present = (
            dim.select(dim_col)
            .join(wanted, dim_col, "left_semi")
            .distinct()
            .select(F.col(dim_col).alias(f"__k_{flag}"), F.lit(True).alias(flag))
        )
        out = (
            out.join(present, F.col(fact_col) == F.col(f"__k_{flag}"), "left")
            .drop(f"__k_{flag}")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
        )
    return out


def find_orphans(
    df: DataFrame, parent: DataFrame, on: str, parent_key: str, strict: bool = False
) -> DataFrame:
    """Rows whose non-NULL key has no parent row.  With `strict`, any such row fails the job.

    The check runs on the executors (raise_error inside the plan), so no row is collected.
    """
    orphans = (
        df.filter(F.col(on).isNotNull())
        .join(parent.select(F.col(parent_key).alias(on)), on, "left_anti")
        .select(*df.columns)
    )
    if strict:
        orphans = orphans.filter(
            F.raise_error(F.concat(F.lit(f"orphan row: {on} = "), F.col(on).cast("string"))).isNull()
        )
    return orphans


def attach_scalar(df: DataFrame, scalar: DataFrame, name: str) -> DataFrame:
    """Add the single value of a one-row, one-column query as a column (a scalar subquery)."""
    return df.withColumn(name, scalar.scalar())


def layer_counts(tables: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """COUNT(*) of each table as rows (layer, table_name, row_count)."""
    parts = [
        t.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for layer, name, t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def next_key(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """One row: 1 + the largest non-NULL value of `col`, or 1 when there is none."""
    return df.agg((F.coalesce(F.max(col), F.lit(0)) + 1).cast("bigint").alias(name or f"next_{col}"))


def sort_rows(df: DataFrame, *order: Column) -> DataFrame:
    """A total sort (range-partitioned) by the given orderings."""
    return df.orderBy(*order)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in an order; planned as a per-partition top-k and a final merge."""
    return df.orderBy(*order).limit(k)
