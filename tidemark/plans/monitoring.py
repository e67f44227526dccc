"""Monitoring the refresh tasks through their run log, newest runs first."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.audit import run_history
from tidemark.plans.warehouse import Sources

# Name patterns (case-insensitive LIKE) of the refresh tasks.
PROCESS_TASKS = ("%PROCESS%",)
GOLD_TASKS = ("%PROCESS_DIM%", "%PROCESS_FAC%")
ROOT_TASK = "ROOT_PROCESS_DATA"


def process_task_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_history(Sources(spark, source_dir).task_history(), PROCESS_TASKS)


def failed_process_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_history(Sources(spark, source_dir).task_history(), PROCESS_TASKS, state="FAILED")


def failed_gold_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_history(Sources(spark, source_dir).task_history(), GOLD_TASKS, state="FAILED")


def succeeded_gold_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_history(Sources(spark, source_dir).task_history(), GOLD_TASKS, state="SUCCEEDED")


def root_task_recent_runs(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The last five root-task runs in the four hours up to `as_of` (default: the newest run)."""
    return run_history(
        Sources(spark, source_dir).task_history(),
        name=ROOT_TASK,
        since_hours=4,
        as_of=as_of,
        limit=5,
        tie_col="query_id",
    )


# Reference SQL (DuckDB, task_history as a view).

PROCESS_TASK_RUNS_SQL = "SELECT * FROM task_history WHERE name ILIKE '%PROCESS%' ORDER BY scheduled_time DESC"

FAILED_PROCESS_RUNS_SQL = (
    "SELECT * FROM task_history WHERE name ILIKE '%PROCESS%' AND state = 'FAILED' ORDER BY scheduled_time DESC"
)

FAILED_GOLD_RUNS_SQL = """
SELECT * FROM task_history
WHERE (name ILIKE '%PROCESS_DIM%' OR name ILIKE '%PROCESS_FAC%') AND state = 'FAILED'
ORDER BY scheduled_time DESC
"""

SUCCEEDED_GOLD_RUNS_SQL = """
SELECT * FROM task_history
WHERE (name ILIKE '%PROCESS_DIM%' OR name ILIKE '%PROCESS_FAC%') AND state = 'SUCCEEDED'
ORDER BY scheduled_time DESC
"""

ROOT_TASK_RECENT_RUNS_SQL = """
SELECT h.* FROM task_history h, (SELECT max(scheduled_time) AS t FROM task_history) m
WHERE lower(h.name) = 'root_process_data' AND h.scheduled_time BETWEEN m.t - INTERVAL 4 HOUR AND m.t
ORDER BY h.scheduled_time DESC, h.query_id ASC LIMIT 5
"""
