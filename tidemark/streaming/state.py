"""Committed table versions of a continuously refreshed warehouse.

Each batch writes every table it changes to new folders named by the batch id, and then writes
one commit record listing the folders of every table.  The latest commit record is the
warehouse's state: a batch that fails before its commit leaves the previous state in force and
is simply run again, and a batch that already has a commit record is skipped when it is
replayed.  Nothing is overwritten while it can still be read, so every commit is also a backup:
`restore` makes an earlier one the state again, by a commit of its own.

Growing tables are stored in parts by key (see `PART_KEYS`) and recorded part by part, so a batch that
touches a few parts writes only those and the record points at older folders for the rest.  A batch that
changes some rows of a part writes only the rows that its keys may concern.  They lie over the part's older
folders, whose rows with the same key marks no longer count (see `split_by_marks`).
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import ts_literal
from tidemark.operators.changes import KEY_MARKS, split_by_marks
from tidemark.plans.warehouse import DDL, PART_COLUMN, PART_KEYS, part_count, part_name, read_declared, write_table
from tidemark.sources import schemas

FOLDER = "layer STRING, name STRING, part STRING, path STRING, older ARRAY<STRUCT<marks: STRING, path: STRING>>"
PROGRESS = "tick TIMESTAMP_NTZ, landed BIGINT, first_open BIGINT"
RECORD = f"{FOLDER}, {PROGRESS}, restored BIGINT, batch_id BIGINT"
WHOLE = None  # the part name of a table stored in one folder

# In how many folders a part may lie, one over the other; the next batch that touches it writes it anew.
FOLDERS_OF_PART = 4

Folders = dict[tuple[str, str], dict[str | None, str]]


class Progress(NamedTuple):
    """Which landed changes the tables hold."""

    tick: dt.datetime | None = None  # the last minute that was applied
    landed: int = -1  # the last landed batch that was looked at
    first_open: int = 0  # the first landed batch that may hold changes of later minutes


class TableVersions:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._latest: tuple[int, Folders] | None = None
        self._progress = Progress()
        # For each part folder, those that it lies over, newest first, each with the marks of the rows that it lost since.
        self._older: dict[str, list[tuple[str | None, str]]] = {}

    @property
    def commits(self) -> str:
        return f"{self.root}/_commits"

    def table_folder(self, key: tuple[str, str], batch_id: int) -> str:
        layer, name = key
        return f"{self.root}/tables/{layer}/{name}/batch={batch_id}"

    def latest(self) -> tuple[int, Folders]:
        """The id of the last committed batch and the folders of each table in it."""
        if self._latest is None:
            records = self.spark.read.schema(RECORD).json(self.commits)
            last = records.agg(F.max("batch_id")).first()[0]
            if last is None:
                raise FileNotFoundError(f"no committed batch under {self.root}")
            folders, self._progress = self._state_of(records, last)
            self._latest = (int(last), folders)
        return self._latest

    def _state_of(self, records: DataFrame, batch_id: int) -> tuple[Folders, Progress]:
        """The folders and the progress that one commit recorded."""
        folders, progress = {}, Progress()
        for r in records.filter(F.col("batch_id") == batch_id).collect():
            progress = Progress(r["tick"], r["landed"], r["first_open"])
            entry = folders.setdefault((r["layer"], r["name"]), {})
            if r["path"] is not None:
                entry[r["part"]] = r["path"]
                self._older[r["path"]] = [tuple(o) for o in r["older"] or []]
        return folders, progress

    def progress(self) -> Progress:
        """How far the landed changes are applied in the last commit."""
        self.latest()
        return self._progress

    def parts_of(self, folder: str, key: tuple[str, str]) -> dict[str | None, str]:
        """The part folders of a table written in parts under `folder`."""
        files = self.spark.read.schema(DDL[key]).parquet(folder).inputFiles()
        parts: dict[str | None, str] = {}
        for f in files:
            m = re.search(rf"/{PART_COLUMN}=([^/]+)/", f)
            if m:
                parts[unquote(m.group(1))] = f[: m.end() - 1]
        return parts

    def commit(self, batch_id: int, folders: dict, progress: Progress = Progress(), restored: int | None = None) -> None:
        """Record the folders of every table as the state after `batch_id`.

        A value may be a folder path (a whole table, or a table in parts whose part folders are
        listed from it) or a mapping of part to folder.  `restored` is the commit that this one goes back to.
        """
        resolved: Folders = {}
        for key, value in folders.items():
            if isinstance(value, str):
                resolved[key] = self.parts_of(value, key) if key in PART_KEYS else {WHOLE: value}
            else:
                resolved[key] = dict(value)
        rows = []
        for (layer, name), parts in sorted(resolved.items()):
            if not parts:
                rows.append((layer, name, None, None, None, *progress, restored))
            for part, path in sorted(parts.items(), key=lambda kv: str(kv[0])):
                rows.append((layer, name, part, path, self._older.get(path), *progress, restored))
        record = self.spark.createDataFrame(rows, f"{FOLDER}, {PROGRESS}, restored BIGINT")
        record.coalesce(1).write.mode("overwrite").json(f"{self.commits}/batch_id={batch_id}")
        self._latest, self._progress = (batch_id, resolved), progress

    def undone(self) -> list[tuple[int, int]]:
        """For each restore, the commit that it went back to and its own; what was committed between them no longer counts."""
        records = self.spark.read.schema(RECORD).json(self.commits)
        return [tuple(r) for r in records.filter(F.col("restored").isNotNull()).select("restored", "batch_id").distinct().collect()]

    def restore(self, before: dt.datetime) -> None:
        """Go back to the newest commit that holds no change of the minute `before` or a later one.

        That may be the start state.  The landed changes stay, so the refresh can apply them again from there.
        """
        records = self.spark.read.schema(RECORD).json(self.commits)
        for back_to, own in self.undone():
            records = records.filter((F.col("batch_id") <= back_to) | (F.col("batch_id") >= own))
        kept = records.filter(F.col("tick").isNull() | (F.col("tick") < ts_literal(before)))
        chosen = kept.agg(F.max("batch_id")).first()[0]
        if chosen is None:
            raise ValueError(f"no commit under {self.root} is older than {before}")
        last = self.latest()[0]
        if chosen == last:
            return
        self.commit(last + 1, *self._state_of(kept, chosen), restored=chosen)

    def initialize(self, tables: dict[tuple[str, str], DataFrame], batch_id: int = -1) -> None:
        """Write the start state as the commit before the first batch."""
        self.commit(batch_id, {key: self.write(key, df, batch_id) for key, df in tables.items()})

    def count_of(self, key: tuple[str, str]) -> int:
        """Into how many parts a table's keys are dealt."""
        names = self.latest()[1].get(key) if self._latest else None
        return int(next(iter(names)).rsplit("-", 1)[1]) if names else part_count(self.spark)

    def touched_parts(self, key: tuple[str, str], rows: DataFrame, columns: Sequence[str]) -> set[str]:
        """The parts of a table that hold the keys in `columns` of `rows`; at most all parts' names are collected."""
        names = rows.dropna(subset=list(columns)).select(part_name(columns, self.count_of(key))).distinct()
        return {r[0] for r in names.collect()}

    def write(self, key: tuple[str, str], df: DataFrame, batch_id: int, dealt: bool = False) -> dict[str | None, str]:
        """Write a table, or some of its parts, for a batch; returns the folders.  `dealt` is that of `write_table`."""
        path = self.table_folder(key, batch_id)
        if key not in PART_KEYS:
            write_table(df, path, key)
            return {WHOLE: path}
        write_table(df, path, key, self.count_of(key), dealt)
        return self.parts_of(path, key)

    def rewrite_parts(self, key: tuple[str, str], parts: set[str], df: DataFrame, batch_id: int, dealt: bool = False) -> dict[str | None, str]:
        """Write `df` in place of the given parts; returns the folders of the whole table."""
        kept = {part: folder for part, folder in self.latest()[1][key].items() if part not in parts}
        written = self.write(key, df, batch_id, dealt)
        self._older.update({folder: [] for folder in written.values()})
        return kept | written

    def lay_over(
        self, key: tuple[str, str], parts: set[str], rows: DataFrame, marks: str | None, batch_id: int, dealt: bool = False
    ) -> dict[str | None, str] | None:
        """Write `rows` over the given parts, in place of the rows whose keys have one of the `marks` (a folder).

        Returns the folders of the whole table, or None if a part has to be written anew: it lies in many
        folders already, or none of `rows` is left for it.
        """
        folders = self.latest()[1][key]
        below = {part: folders[part] for part in parts if part in folders}
        if any(len(self._older.get(folder, [])) + 1 >= FOLDERS_OF_PART for folder in below.values()):
            return None
        written = self.write(key, rows, batch_id, dealt)
        if not below.keys() <= written.keys():
            return None
        for part, folder in written.items():
            self._older[folder] = [(marks, below[part]), *self._older.get(below[part], [])] if part in below else []
        return folders | written

    def read(self, key: tuple[str, str], parts: set | None = None) -> DataFrame:
        """A table of the latest commit, or only the given parts of a table stored in parts."""
        folders = self.latest()[1][key]
        if WHOLE in folders:
            return read_declared(self.spark, folders[WHOLE], DDL[key])
        # Folders whose rows are replaced by the same later batches are read together.
        scans: dict[tuple[str, ...], list[str]] = {}
        for part, path in folders.items():
            if parts is not None and part not in parts:
                continue
            replaced: tuple[str, ...] = ()
            scans.setdefault(replaced, []).append(path)
            for marks, older in self._older.get(path, []):
                replaced = replaced if marks is None else (*replaced, marks)
                scans.setdefault(replaced, []).append(older)
        if not scans:
            return self.spark.createDataFrame([], schemas.struct_type(DDL[key]))
        rows = []
        for replaced, paths in scans.items():
            df = self.spark.read.schema(DDL[key]).option("recursiveFileLookup", "true").parquet(*paths)
            for marks in replaced:
                df = split_by_marks(df, self.spark.read.schema(KEY_MARKS).parquet(marks), PART_KEYS[key])[1]
            rows.append(df.select(*schemas.column_names(DDL[key])))
        return reduce(DataFrame.unionByName, rows)

    def add_rows(self, key: tuple[str, str], rows: DataFrame, batch_id: int) -> None:
        """Commit a table in parts with `rows` added as `batch_id`; without rows, nothing is committed."""
        parts = self.touched_parts(key, rows, PART_KEYS[key])
        if parts:
            folders = self.lay_over(key, parts, rows, None, batch_id)
            if folders is None:
                folders = self.rewrite_parts(key, parts, self.read(key, parts).unionByName(rows), batch_id)
            self.commit(batch_id, {**self.latest()[1], key: folders}, self._progress)

    def state(self) -> dict[tuple[str, str], DataFrame]:
        return {key: self.read(key) for key in self.latest()[1]}
