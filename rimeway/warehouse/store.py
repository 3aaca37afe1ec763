"""Parquet tables under one root folder, with atomic multi-table commits.

Spark writes all data to new folders. The data becomes visible only when a small, versioned JSON
commit file lists the folders that make up each table:

    <root>/<table>/write=<id>/[<day column>=<date key>/]part-*.parquet
    <root>/_commits/<version>.json

A job can therefore be validated, aborted or killed at any point without exposing partial writes.
Files are never overwritten or deleted. A warehouse supports one writer at a time.
"""

from __future__ import annotations

import copy
import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from rimeway.folders import Folder
from rimeway.operators.bloom import apply_bloom_filter
from rimeway.operators.skew import first_per_key
from rimeway.scratch import new_scratch_path
from rimeway.warehouse.tables import Table

# Folder name prefixes for appended and upserted rows, followed by the commit version.
_ADDED, _REVISED = "write=v", "write=r"


def collect_date_keys(df: DataFrame, date_col: Column | str) -> list[int]:
    """Return the sorted distinct date keys of `df`. At one per day, they are safe to collect."""
    return sorted(key for (key,) in df.select(date_col).distinct().collect())


def _parse_partition_day(folder: str) -> int | None:
    return int(folder.rpartition("=")[2]) if "/" in folder else None


def _parse_folder_version(folder: str) -> int:
    return int(folder[len(_ADDED) : folder.index("-")])


def _with_revision_columns(table: Table) -> Table:
    return (
        table.with_columns("revision bigint, deleted boolean")
        if table.revisable
        else table
    )


def _get_latest_revisions(table: Table, df: DataFrame) -> DataFrame:
    return first_per_key(df, table.key, [desc("revision")])


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


class Warehouse:
    """The warehouse at `root`. An empty or missing folder is treated as an empty warehouse."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.root = self.folder.location
        self.commits = Folder(spark, f"{self.root}/_commits")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse that lasts until the application ends."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def latest_version(self) -> int:
        """Return the latest commit version, or 0 if there are no commits.

        Versions are contiguous, so an exponential search avoids listing the commit files.
        """

        def is_missing(version: int) -> bool:
            return not self.commits.exists(_commit_file_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit, for consistent reads across tables."""
        return Snapshot(self)

    def begin(self) -> Transaction:
        """Begin a transaction. As a context manager, it commits unless the block raises."""
        return Transaction(self)

    def read(self, table: Table, days: Collection[int] | None = None) -> DataFrame:
        """Read a table's committed rows, optionally limited to the `days` partitions."""
        return self.snapshot().read(table, days)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted writes, for a retention job to delete between jobs."""
        tables = self.snapshot().tables
        referenced = {
            (name, folder.partition("/")[0])
            for name in tables
            for folder in tables[name]
        }
        return [
            f"{self.root}/{name}/{write_dir}"
            for name in self.folder.names()
            for write_dir in self.folder.names(name)
            if write_dir.startswith("write=") and (name, write_dir) not in referenced
        ]


class Snapshot:
    """A view of all tables as of one commit, isolated from later commits.

    `marks` holds small metadata values committed with the tables, such as the last surrogate key.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.version = version = warehouse.latest_version()
        state = (
            json.loads(warehouse.commits.read_text(_commit_file_name(version)))
            if version
            else {}
        )
        self.tables: dict[str, list[str]] = state.get("tables", {})
        self.marks: dict[str, Any] = state.get("marks", {})

    def has(self, table: Table) -> bool:
        return table.name in self.tables

    def days(self, table: Table) -> list[int]:
        """Return the date keys for which a day-partitioned table has rows."""
        return sorted(
            {_parse_partition_day(folder) for folder in self.tables.get(table.name, [])}
        )

    def read(
        self,
        table: Table,
        days: Collection[int] | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, returning an empty DataFrame if it does not exist.

        With `days`, other partitions are pruned before file listing. With `among`, the scan is
        filtered by a Bloom filter of its rows (see `apply_bloom_filter`), so false positives may
        remain. For a revisable table, the columns of `among` must be part of the key.
        """
        requested_days = None if days is None else set(days)
        folders = self.tables.get(table.name, [])
        folders = [
            folder
            for folder in folders
            if requested_days is None or _parse_partition_day(folder) in requested_days
        ]
        revised_days = {
            _parse_partition_day(folder)
            for folder in folders
            if folder.startswith(_REVISED)
        }

        def scan_partitions(has_revisions: bool) -> DataFrame:
            selected = [
                name
                for name in folders
                if (_parse_partition_day(name) in revised_days) == has_revisions
            ]
            df = self._scan(table, selected)
            return (
                apply_bloom_filter(df, among) if selected and among is not None else df
            )

        df = scan_partitions(False)
        if revised_days:
            df = df.union(
                _get_latest_revisions(table, scan_partitions(True)).filter(
                    "deleted is not true"
                )
            )
        return table.conform(df) if table.revisable else df

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        table = _with_revision_columns(table)
        if not folders:
            null_exprs = [f"null as `{name}`" for name in table.schema.names]
            return table.conform(self.spark.range(1).selectExpr(*null_exprs)).limit(0)
        base_path = f"{self.warehouse.root}/{table.name}"
        reader = self.spark.read.schema(table.ddl).option("basePath", base_path)
        return table.conform(
            reader.parquet(*[f"{base_path}/{name}" for name in folders])
        )


class Transaction(Snapshot):
    """A set of writes, visible only to this transaction until `commit` publishes them atomically.

    Different tables may be written from different threads. `grown` holds the tables that received
    appends or upserts, keyed by name.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.grown: dict[str, Table] = {}
        self._published = self._state()

    def frozen(self) -> Snapshot:
        """Return a snapshot of this transaction's current state, isolated from its later writes."""
        snapshot = copy.copy(self)
        snapshot.tables, snapshot.marks = dict(self.tables), dict(self.marks)
        return snapshot

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(table.name, [])

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self.tables[table.name] = []

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from its current contents."""
        self.tables[table.name] = self._write(table, df)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df`, creating the table if it does not exist."""
        self._grow(table, self._write(table, df))

    def revise(self, table: Table, df: DataFrame) -> None:
        """Upsert `df` by key, at most once per transaction, without rewriting other rows.

        A row whose optional `deleted` column is true is a tombstone that deletes its key. Until a
        partition is compacted, reads select the latest row for each key (merge-on-read).
        """
        self._grow(table, self._write(table, df, _REVISED))

    def compact(self, table: Table, after_version: int = 0) -> None:
        """Compact the writes made after `after_version` into one per table or day partition."""
        folders = self.tables.get(table.name, [])
        recent_folders = [
            folder
            for folder in folders
            if _parse_folder_version(folder) > after_version
        ]
        writes_per_day = Counter(map(_parse_partition_day, recent_folders))
        to_compact = {
            folder
            for folder in recent_folders
            if writes_per_day[_parse_partition_day(folder)] > 1
        }
        if not to_compact:
            return
        df = self._scan(table, sorted(to_compact))
        prefix = _ADDED
        if any(folder.startswith(_REVISED) for folder in to_compact):
            df = _get_latest_revisions(table, df)
            if after_version:
                prefix = _REVISED
            else:
                df = df.filter("deleted is not true")
        if table.day is None:
            df = df.hint("rebalance")
        elif table.prearranged:
            df = df.hint("rebalance", table.day).sortWithinPartitions(
                table.day, *table.key
            )
        retained_folders = [folder for folder in folders if folder not in to_compact]
        self.tables[table.name] = retained_folders + self._write(table, df, prefix)

    def replace_days(self, table: Table, df: DataFrame, days: Collection[int]) -> None:
        """Overwrite the `days` partitions with `df`, leaving other partitions untouched."""
        days = set(days)
        new_folders = self._write(table, df) if days else []
        if (
            unexpected_days := {_parse_partition_day(folder) for folder in new_folders}
            - days
        ):
            raise ValueError(
                f"{table.name}: rows of {sorted(unexpected_days)} are outside the given days"
            )
        retained_folders = [
            folder
            for folder in self.tables.get(table.name, [])
            if _parse_partition_day(folder) not in days
        ]
        self.tables[table.name] = retained_folders + new_folders

    def commit(self) -> None:
        """Commit the transaction. Raises `FileExistsError` if another has committed since `begin`.

        See `Folder.publish_text` for where this guarantee also covers simultaneous commits.
        """
        state = self._state()
        if state != self._published:
            self.warehouse.commits.publish_text(
                _commit_file_name(self.version + 1), state
            )
            self.version += 1
            self._published = state

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error_type is None:
            self.commit()

    def _state(self) -> str:
        return json.dumps(
            {"tables": self.tables, "marks": self.marks}, indent=1, sort_keys=True
        )

    def _grow(self, table: Table, folders: list[str]) -> None:
        self.tables[table.name] = self.tables.get(table.name, []) + folders
        self.grown[table.name] = table

    def _write(self, table: Table, df: DataFrame, prefix: str = _ADDED) -> list[str]:
        write_dir = f"{prefix}{self.version + 1}-{uuid.uuid4().hex[:16]}"
        path = f"{self.warehouse.root}/{table.name}/{write_dir}"
        if table.revisable:
            defaults = {"revision": self.version + 1, "deleted": False}
            input_columns = df.columns
            df = df.withColumns(
                {k: lit(v) for k, v in defaults.items() if k not in input_columns}
            )
        df = _with_revision_columns(table).conform(df)
        if table.day and not table.prearranged:
            df = df.hint("rebalance", table.day)
        df.write.parquet(path, partitionBy=table.day)
        if table.day is None:
            return [write_dir]
        names = self.warehouse.folder.names(f"{table.name}/{write_dir}")
        return [
            f"{write_dir}/{name}" for name in names if name.startswith(f"{table.day}=")
        ]
