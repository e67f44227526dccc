"""Nested values: arrays of objects per group, and flattening them back into rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_object(fields: Mapping[str, Column | str]) -> Column:
    """A struct with named fields (an object with a fixed shape)."""
    return F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()])


def collect_objects(
    df: DataFrame,
    by: Sequence[str],
    fields: Mapping[str, Column | str],
    array_name: str = "lines",
    count_name: str | None = "line_count",
) -> DataFrame:
    """One row per group with a sorted array of one object per row (repeats kept) and its size.

    Objects sort ascending field by field, NULLs first, so the array does not depend on the order
    rows arrive in.  Groups must be bounded (for example the lines of one ticket).
    """
    aggs = [F.sort_array(F.collect_list(build_object(fields))).alias(array_name)]
    if count_name:
        aggs.insert(0, F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*by).agg(*aggs)


def flatten_array(
    df: DataFrame,
    array_col: str,
    keep: Sequence[str],
    fields: Mapping[str, str],
    position: str = "position",
) -> DataFrame:
    """One row per array element with its 0-based position and typed element fields."""
    exploded = df.select(*keep, F.posexplode(array_col).alias(position, "__el"))
    return exploded.select(
        *keep,
        F.col(position).cast("int").alias(position),
        *[F.col(f"__el.{src}").alias(name) for name, src in fields.items()],
    )


def extract_path(json_col: Column | str, path: str, type_name: str) -> Column:
    """Typed field access into JSON text, such as value:item_sk::BIGINT."""
    c = F.col(json_col) if isinstance(json_col, str) else json_col
    return F.variant_get(F.parse_json(c), path, type_name)
