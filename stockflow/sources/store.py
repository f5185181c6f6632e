"""Parquet tables updated through named, atomic batches.

Parquet has no transactions, but booking an order must write its header, lines and movements
atomically. Spark therefore writes each batch to new directories::

    <root>/<table>/[month=2024-03-01/]write=<id>/part-*.parquet

and a small commit file in ``<root>/_commits`` then records which directories the batch added and
which it retired. Readers follow this commit log, so a job that fails midway has no visible effect,
and a batch whose name is already committed is never applied again. Files are never overwritten.

Only one ``TableStore`` may write to a root at a time. Jobs may share it and run concurrently, as
long as none of them replaces a table that another writes.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock
from typing import Literal
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.session import run_concurrently
from stockflow.sources.files import Location, OwnedFolder, TemporaryFolder
from stockflow.sources.schemas import STRING, Table
from stockflow.sources.scratch import new_scratch_path

# Spark's partition name for rows with a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Name prefix of compaction batches, which merge files without changing any rows.
MERGE_BATCH_PREFIX = "merge:"


@dataclass(frozen=True)
class Write:
    """A batch's write operation on a single table."""

    table: Table
    rows: DataFrame
    mode: Literal["append", "replace", "replace_partitions"]
    emptied: Collection[str] = ()  # partitions to clear even if they receive no rows
    dealt: bool = (
        False  # whether the rows are already partitioned to match the output files
    )


def append(table: Table, rows: DataFrame) -> Write:
    """Return a write that appends rows, creating the table if needed."""
    return Write(table, rows, "append")


def replace(table: Table, rows: DataFrame) -> Write:
    """Return a write that replaces the entire table with ``rows``."""
    return Write(table, rows, "replace")


def replace_partitions(
    table: Table, rows: DataFrame, emptied: Collection[str] = ()
) -> Write:
    """Return a write that replaces the partitions in ``rows``, plus any listed in ``emptied``."""
    return Write(table, rows, "replace_partitions", emptied)


def collect_partitions(table: Table, rows: DataFrame) -> set[str]:
    """Collect the table's distinct partition values (months or days) that occur in ``rows``."""
    values = rows.select(table.partitioning.value().cast("string")).distinct()
    return {value or NULL_PARTITION for (value,) in values.collect()}


def _parse_partition_value(folder: str) -> str:
    return folder.split("/")[0].split("=")[1]


class TableStore:
    """Manage the tables under a root directory, by default a new one in shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(spark, root or new_scratch_path(spark, "tables"))
        self._log = self.root / "_commits"
        self._recording = Lock()
        self._made: set[str] = set()
        self._commits: list[dict] = []
        self._by_name: dict[str, dict] = {}
        self._live: dict[str, frozenset[str]] = defaultdict(frozenset)
        for name in self._log.glob("*.json"):
            self._remember(json.loads((self._log / name).read_text().splitlines()[-1]))

    def batches(self, table: Table | None = None, after: int = 0) -> list[str]:
        """Return committed batch names, oldest first, optionally only those that wrote ``table``.

        The store's first ``after`` batches are skipped.
        """
        commits = self._commits[after:]
        return [
            c["batch"] for c in commits if table is None or table.name in c["tables"]
        ]

    def batches_until_rewrite(self, *tables: Table) -> int:
        """Return the batch count as of the latest batch that replaced rows in these tables."""
        for index in reversed(range(len(self._commits))):
            commit = self._commits[index]
            has_retired = any(
                self._folders([commit], table, "retired") for table in tables
            )
            if has_retired and not commit["batch"].startswith(MERGE_BATCH_PREFIX):
                return index + 1
        return 0

    def batches_after(self, table: Table, other: Table) -> list[str]:
        """Return the batches that wrote ``table`` since ``other`` was last written."""
        other_versions = [
            n for n, c in enumerate(self._commits, 1) if other.name in c["tables"]
        ]
        later_commits = self._commits[max(other_versions, default=0) :]
        return [
            commit["batch"]
            for commit in later_commits
            if table.name in commit["tables"]
        ]

    def batches_seen_by(self, *dfs: DataFrame) -> int:
        """Return the batch count as of the latest batch whose files the DataFrames read."""
        write_dirs = {path.split("/")[-2] for df in dfs for path in df.inputFiles()}
        for index in reversed(range(len(self._commits))):
            changes = self._commits[index]["tables"].values()
            if any(
                folder.split("/")[-1] in write_dirs
                for c in changes
                for folder in c["added"]
            ):
                return index + 1
        return 0

    def batches_covered(self, table: Table) -> int:
        """Return the ``covers`` value of the last batch that wrote the table."""
        return [c.get("covers", 0) for c in self._commits if table.name in c["tables"]][
            -1
        ]

    def has_batch(self, batch_name: str) -> bool:
        return batch_name in self._by_name

    def has_table(self, table: Table) -> bool:
        return table.name in self._live

    def rebuild_name(self, table: Table, batch_name: str) -> str:
        """Return the name for a batch that replaces a table; multi-step jobs append ``/<step>``.

        The committed name is reused only if nothing else has written the table since. A rerun is
        therefore skipped or resumed, while reverting to an earlier input rebuilds the table.
        """
        last_batch = self.batches(table)[-1:]
        if last_batch and last_batch[0].startswith(f"{batch_name}#"):
            return last_batch[0].split("/")[0]
        return f"{batch_name}#{len(self._commits)}"

    def partitions(self, table: Table) -> list[str]:
        """Return a partitioned table's partition values, sorted lexicographically."""
        return sorted(
            {_parse_partition_value(folder) for folder in self._live_folders(table)}
        )

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or of selected partitions. An unwritten table is empty."""
        folders = self._live_folders(table)
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        df = self._scan(table, folders).select(table.columns)
        return table.fold(df).select(table.columns) if table.fold else df

    def scan(self, table: Table) -> DataFrame:
        """Read the rows as stored, with their ``month`` or ``day`` column for partition pruning."""
        return self._scan(table, self._live_folders(table))

    def written_by(
        self, table: Table, *batch_names: str, live: bool = False
    ) -> DataFrame:
        """Read the rows these batches wrote to a table, including replaced ones unless ``live``."""
        folders = self._added_by(table, batch_names)
        if live:
            folders = sorted(set(folders).intersection(self._live_folders(table)))
        return self._scan(table, folders).select(table.columns)

    def retired_folders(self, table: Table) -> list[str]:
        """Return the paths that contain only replaced rows."""
        return self._paths(table, self._folders(self._commits, table, "retired"))

    def unused_folders(self, table: Table) -> list[str]:
        """Return the paths with no current rows: retired, never committed, or left in staging."""
        unused = sorted(
            set(self._found_folders(table)) - set(self._live_folders(table))
        )
        staged = [
            (self.root / path).path
            for path in self.root.glob(f"_staging-*/{table.name}")
        ]
        return self._paths(table, unused) + staged

    def remove_retired(self, table: Table) -> None:
        """Delete the retired directories that this instance wrote. No reader may still use them.

        Directories from earlier runs are never deleted; ``unused_folders`` lists them for cleanup.
        """
        for path in self._made.intersection(self.retired_folders(table)):
            OwnedFolder(self.spark, path).remove()
            self._made.remove(path)

    def append_unseen(self, table: Table, rows: DataFrame) -> Write:
        """Return a write that appends the distinct rows not already in the table."""
        return append(table, rows.select(table.columns).subtract(self.read(table)))

    def commit(self, batch_name: str, *writes: Write, covers: int = 0) -> None:
        """Apply the writes atomically, skipping the batch if it is already committed.

        For a derived table, ``covers`` records how many of the store's first batches it reflects.
        """
        if self.has_batch(batch_name):
            return
        table_names = [write.table.name for write in writes]
        if len(set(table_names)) < len(table_names):
            raise ValueError(f"batch {batch_name} writes a table twice: {table_names}")
        write_id = uuid4().hex
        changes = run_concurrently(
            self.spark, lambda write: self._write_files(write, write_id), writes
        )
        self._record(
            {
                "batch": batch_name,
                "covers": covers,
                "tables": dict(zip(table_names, changes)),
            }
        )

    def adopt(self, batch_name: str, table: Table) -> None:
        """Register a fully written directory at the table's path (e.g. staged) as a new table."""
        if self.has_table(table):
            raise ValueError(f"{self.root.path} has a table {table.name} already")
        change = {"added": self._found_folders(table), "retired": []}
        self._record({"batch": batch_name, "covers": 0, "tables": {table.name: change}})

    @contextmanager
    def staging(self) -> Iterator["TableStore"]:
        """Yield a temporary store under this root for intermediate results, deleted on exit."""
        folder = TemporaryFolder(self.spark, f"{self.root.path}/_staging-{uuid4().hex}")
        try:
            yield TableStore(self.spark, folder.path)
        finally:
            folder.remove()

    def _record(self, commit: dict) -> None:
        temp_file = self._log / f"{uuid4().hex}.draft"
        temp_file.write_text(json.dumps(commit))
        with self._recording:
            temp_file.rename(self._log / f"{len(self._commits):010d}.json")
            self._remember(commit)

    def _remember(self, commit: dict) -> None:
        for name, change in commit["tables"].items():
            self._live[name] = (
                self._live[name].difference(change["retired"]).union(change["added"])
            )
        self._by_name[commit["batch"]] = commit
        self._commits.append(commit)

    def _write_files(self, write: Write, write_id: str) -> dict[str, list[str]]:
        table = write.table
        df = write.rows.select(table.columns).to(table.schema)
        table_dir = self.root / table.name
        write_dir = f"write={write_id}"
        if table.partitioning:
            partition_col = table.partitioning.name
            df = df.withColumns(
                {partition_col: table.partitioning.value(), "write": F.lit(write_id)}
            )
            # Unlike repartition, a rebalance splits a skewed partition across multiple tasks.
            df = df if write.dealt else df.hint("rebalance", partition_col)
            df.write.parquet(table_dir.path, "append", [partition_col, "write"])
        else:
            df.write.parquet((table_dir / write_dir).path)

        added = table_dir.glob(f"*/{write_dir}") if table.partitioning else [write_dir]
        self._made.update(self._paths(table, added))
        retired = [] if write.mode == "append" else self._live_folders(table)
        if write.mode == "replace_partitions":
            affected_partitions = {*map(_parse_partition_value, added), *write.emptied}
            retired = [
                folder
                for folder in retired
                if _parse_partition_value(folder) in affected_partitions
            ]
        return {"added": added, "retired": retired}

    @staticmethod
    def _folders(commits: list[dict], table: Table, change_type: str) -> list[str]:
        changes = (commit["tables"].get(table.name) for commit in commits)
        return [folder for entry in changes if entry for folder in entry[change_type]]

    def _added_by(self, table: Table, batch_names: Collection[str]) -> list[str]:
        commits = [
            self._by_name[name]
            for name in dict.fromkeys(batch_names)
            if self.has_batch(name)
        ]
        return self._folders(commits, table, "added")

    def _live_folders(self, table: Table) -> list[str]:
        return sorted(self._live.get(table.name, ()))

    def _found_folders(self, table: Table) -> list[str]:
        return (self.root / table.name).glob(
            "*/write=*" if table.partitioning else "write=*"
        )

    def _paths(self, table: Table, folders: list[str]) -> list[str]:
        return [f"{self.root.path}/{table.name}/{folder}" for folder in folders]

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if table.partitioning and table.partitioning.name not in table.columns:
            table = table.extended(**{table.partitioning.name: table.partitioning.kind})
        if not folders:
            return self.spark.createDataFrame([], table.schema).limit(0)
        reader = self.spark.read.schema(table.extended(write=STRING).schema)
        reader = reader.option("basePath", f"{self.root.path}/{table.name}")
        return reader.parquet(*self._paths(table, folders)).drop("write")
