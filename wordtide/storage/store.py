"""Parquet tables that a job updates together through atomic commits.

Spark writes each commit's rows to a new subfolder. A numbered manifest, written last, publishes the commit and
lists the parts of every table. An interrupted commit therefore has no visible effect, and results stay consistent
with their state. Only the latest manifest is read, and committing never lists earlier commits. Nothing is
overwritten or deleted; ``Store.expired`` lists the folders that a retention policy may delete.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wordtide.concurrency import run_concurrently
from wordtide.errors import StorageError
from wordtide.storage.filesystem import SharedPath, escape_glob

MANIFESTS_DIR = "_manifests"
COMMIT_PREFIX = "commit-"
PARTITION_COLUMN = "section"


@dataclass(frozen=True)
class SnapshotTable:
    """A table that is fully replaced by each commit.

    If ``sectioned_by`` names an integer column, the table is partitioned by it and partitions can be read separately.
    """

    name: str
    schema: str
    sectioned_by: str | None = field(default=None, kw_only=True)


@dataclass(frozen=True)
class AppendOnlyTable(SnapshotTable):
    """A table to which each commit appends rows.

    When a tier reaches ``fan_in`` parts, they are compacted into one part of the next tier. Both the number of
    parts and the write amplification therefore grow logarithmically with the number of commits.
    """

    fan_in: int = field(default=16, kw_only=True)


@dataclass(frozen=True)
class MergeOnReadTable(AppendOnlyTable):
    """A table too large to rewrite for every micro-batch, so each commit appends a delta with one row per key.

    ``merge`` combines rows from multiple commits by key. The optional ``view`` transforms the merged result on read.
    """

    merge: Callable[[DataFrame], DataFrame]
    view: Callable[[DataFrame], DataFrame] | None = None


class TablePart(NamedTuple):
    """The folder that one commit wrote for a table."""

    commit: str
    tier: int
    sections: list[int]


class Store:
    """One job's tables under ``root``, as of the latest commit. Supports a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # The number of commits so far.
        self.version = self._count_commits()
        manifest = (
            json.loads(self._manifest(self.version - 1).read_text())
            if self.version
            else {}
        )
        self._parts = {
            name: [TablePart(*part) for part in parts]
            for name, parts in manifest.items()
        }

    def read(
        self, table: SnapshotTable, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table, optionally limited to the given partitions. The result is empty before the first commit."""
        parts = self._parts.get(table.name, [])
        df = self._scan(table, parts, partitions)
        if not isinstance(table, MergeOnReadTable):
            return df
        merged = table.merge(df) if len(parts) > 1 else df
        return table.view(merged) if table.view else merged

    def commit(self, changes: Mapping[SnapshotTable, DataFrame]) -> None:
        """Write each DataFrame to its table, then publish all changes atomically."""
        commit_name = f"{COMMIT_PREFIX}{self.version:09d}-{uuid.uuid4().hex[:8]}"
        written = run_concurrently(
            self.spark,
            (partial(self._write, commit_name, *change) for change in changes.items()),
        )
        parts = self._parts | {
            table.name: table_parts
            for table, table_parts in zip(changes, written, strict=True)
        }
        manifest = self._manifest(self.version)
        if manifest.exists():
            raise StorageError(f"Another run wrote to {self.root} in the meantime.")
        manifest.create(json.dumps(parts))
        self._parts, self.version = parts, self.version + 1

    def folders(
        self, table: SnapshotTable, partitions: Collection[int] | None = None
    ) -> list[str]:
        """List the Parquet folders in the current version of a table."""
        return self._folders(table, self._parts.get(table.name, []), partitions)

    def expired(self, table: SnapshotTable) -> list[str]:
        """List a table's unreferenced folders: those that were replaced, compacted or never committed."""
        live_commits = {part.commit for part in self._parts.get(table.name, [])}
        names = sorted(
            SharedPath(self.spark, self.root).children().keys() - live_commits
        )
        expired_commits = (
            name
            for name in names
            if COMMIT_PREFIX < name < f"{COMMIT_PREFIX}{self.version:09d}"
        )
        folders = (f"{self.root}/{name}/{table.name}" for name in expired_commits)
        return [folder for folder in folders if SharedPath(self.spark, folder).exists()]

    def _manifest(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/{MANIFESTS_DIR}/{version:09d}.json")

    def _count_commits(self) -> int:
        """Find the first version without a manifest, using exponential search followed by binary search."""
        bound = 1
        while self._manifest(bound - 1).exists():
            bound *= 2
        versions = range(bound - 1)
        return bisect_left(
            versions,
            True,
            lo=bound // 2,
            key=lambda version: not self._manifest(version).exists(),
        )

    def _folders(
        self,
        table: SnapshotTable,
        parts: list[TablePart],
        partitions: Collection[int] | None,
    ) -> list[str]:
        if not table.sectioned_by:
            return [f"{self.root}/{part.commit}/{table.name}" for part in parts]
        return [
            f"{self.root}/{part.commit}/{table.name}/{PARTITION_COLUMN}={partition}"
            for part in parts
            for partition in part.sections
            if partitions is None or partition in partitions
        ]

    def _scan(
        self,
        table: SnapshotTable,
        parts: list[TablePart],
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        if folders := self._folders(table, parts, partitions):
            return self.spark.read.schema(table.schema).parquet(
                *map(escape_glob, folders)
            )
        return self.spark.createDataFrame([], table.schema).limit(0)

    def _write(
        self, commit: str, table: SnapshotTable, df: DataFrame
    ) -> list[TablePart]:
        """Write a new part that includes any parts due for compaction, and return the table's updated part list."""
        retained, to_compact, tier = _plan_compaction(
            table, self._parts.get(table.name, [])
        )
        df = df.to(StructType.fromDDL(table.schema))
        folder = f"{self.root}/{commit}/{table.name}"
        if to_compact:
            df = df.unionByName(self._scan(table, to_compact))
            df = table.merge(df) if isinstance(table, MergeOnReadTable) else df
        if not table.sectioned_by:
            df.write.parquet(folder)
            return [*retained, TablePart(commit, tier, [])]
        df.withColumn(PARTITION_COLUMN, col(table.sectioned_by)).write.partitionBy(
            PARTITION_COLUMN
        ).parquet(folder)
        partition_dirs = (
            name
            for name in SharedPath(self.spark, folder).children()
            if name.startswith(PARTITION_COLUMN)
        )
        return [
            *retained,
            TablePart(
                commit,
                tier,
                sorted(int(name.partition("=")[2]) for name in partition_dirs),
            ),
        ]


def _plan_compaction(
    table: SnapshotTable, parts: list[TablePart]
) -> tuple[list[TablePart], list[TablePart], int]:
    """Return the parts to retain, the parts to compact into the new part, and the new part's tier."""
    if not isinstance(table, AppendOnlyTable):
        return [], [], 0
    num_retained, tier = len(parts), 0
    while sum(part.tier == tier for part in parts[:num_retained]) >= table.fan_in - 1:
        num_retained, tier = sum(part.tier > tier for part in parts), tier + 1
    return parts[:num_retained], parts[num_retained:], tier
