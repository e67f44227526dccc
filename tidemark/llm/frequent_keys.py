"""Joining rows to a table of their keys when some keys are very frequent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_by_frequency(rows: DataFrame, table: DataFrame, key: str, count: str, most: int = 100_000) -> DataFrame:
    """`rows` joined to `table`, which has one row for each `key` and says in `count` how many `rows` have it.

    At most `most` keys can each have 1/`most` of all rows or more: these are broadcast.  The rest is
    shuffled, where no key has enough rows to slow a task down.  Rows without a key in `table` are
    left out, null keys too.
    """
    least = (table.agg(F.sum(count)).first()[0] or 0) / most
    often, seldom = table.where(F.col(count) >= least), table.where(F.col(count) < least)
    frequent = rows.join(F.broadcast(often), key)
    rare = rows.join(F.broadcast(often.select(key)), key, "left_anti").join(seldom, key)
    return frequent.unionByName(rare)
