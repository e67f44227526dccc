"""Queries over a task run log: matching names, states and recent runs, newest first."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import shift_time, ts_literal
from tidemark.operators.relational import filter_ilike


def run_history(
    log: DataFrame,
    patterns: Sequence[str] = (),
    state: str | None = None,
    name: str | None = None,
    since_hours: int | None = None,
    as_of: dt.datetime | None = None,
    limit: int | None = None,
    time_col: str = "scheduled_time",
    tie_col: str | None = None,
) -> DataFrame:
    """Runs whose name matches any case-insensitive LIKE pattern (or equals `name` ignoring case),
    optionally in one exact state and within `since_hours` before `as_of` (default: the newest
    run time in the log), newest first; `limit` keeps the newest n, ties by `tie_col`.
    """
    out = filter_ilike(log, "name", any_of=patterns) if patterns else log
    if name is not None:
        out = out.filter(F.lower(F.col("name")) == F.lit(name.lower()))
    if state is not None:
        out = out.filter(F.col("state") == F.lit(state))
    if since_hours is not None:
        end = ts_literal(as_of) if as_of is not None else log.agg(F.max(time_col)).scalar()
        out = out.filter((F.col(time_col) >= shift_time(end, "HOUR", -since_hours)) & (F.col(time_col) <= end))
    order = [F.col(time_col).desc_nulls_last()]
    if tie_col:
        order.append(F.col(tie_col).asc())
    out = out.orderBy(*order)
    if limit is not None:
        out = out.limit(limit)
    return out
