"""Versioned Parquet tables with atomic multi-table commits.

Every write goes to a new folder. A numbered JSON manifest lists the folders that make up each
table, and renaming the manifest into place commits them all atomically. A job that fails before
committing leaves only unreferenced folders, so no rollback is needed. If the tables are registered
in the catalog, a commit also updates their views.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from itertools import groupby
from posixpath import dirname
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallylake.errors import ConcurrentWriteError
from tallylake.sources import catalog
from tallylake.sources.bronze import Bronze, CompactedLoads
from tallylake.sources.inputs import get_input_location
from tallylake.sources.paths import ClusterPath
from tallylake.sources.scratch import create_scratch_folder
from tallylake.sources.tables import Table

COMPACTED = "bronze_compacted"
_HISTORY = "bronze_history"
_CATALOG_PREFIX = "catalog_prefix"
_VERSION_FILE = "{:010d}.json"
# Written next to a version's manifest once all catalog views point at that version.
_REGISTERED_MARKER_FILE = "{:010d}.shown"
# Use small Parquet pages for sorted tables so that lookups can skip most of them.
_SORTED_PAGE_ROWS = {"parquet.page.row.count.limit": "2000"}
_catalog_lock = Lock()


class Lakehouse:
    """Bronze and the tables derived from it, under one root on a file system with atomic rename."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        if not root:
            raise ValueError("The location of the lakehouse is required.")
        self.spark = spark
        self.root = ClusterPath(spark, root)
        self._versions = self.root / "_versions"

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Lakehouse:
        """Open an initialized lakehouse, failing fast on a mistyped location."""
        lake = cls(spark, root)
        if not lake.snapshot().version:
            raise FileNotFoundError(
                f"There is no lakehouse at {lake.root}; set one up first."
            )
        return lake

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse that is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark))

    @classmethod
    def trial(cls, spark: SparkSession, data_dir: str) -> Lakehouse:
        """Create a temporary lakehouse with the ``bronze_trades`` input as its bronze history."""
        lake = cls.temporary(spark)
        lake.attach_history(get_input_location(data_dir, "bronze_trades"))
        return lake

    @property
    def bronze(self) -> Bronze:
        """The append-only trades table, which is committed separately from the derived tables."""
        return self.snapshot().bronze

    def append_to_bronze(self, df: DataFrame, after_loads: int) -> DataFrame:
        """Call ``Bronze.append`` and refresh the catalog table so that it includes the new load."""
        appended_df = self.bronze.append(df, after_loads)
        if (prefix := self.snapshot().note(_CATALOG_PREFIX)) is not None:
            catalog.refresh_bronze_listing(self.spark, prefix)
        return appended_df

    def attach_history(self, location: str) -> None:
        """Seed bronze with existing Parquet data, which is read in place and never modified."""
        history_path = ClusterPath(self.spark, location)
        if not history_path.exists():
            raise FileNotFoundError(location)
        bronze = self.bronze
        if bronze.history == str(history_path):
            return
        if not bronze.is_empty():
            raise ValueError("A history can only be attached to an empty bronze table.")
        with self.transaction() as txn:
            txn.set_note(_HISTORY, str(history_path))

    def name_tables(self, prefix: str | None = None) -> None:
        """Register the tables in the catalog, one namespace per layer, and keep them in sync.

        A prefix avoids namespace collisions between lakehouses. It cannot be changed once set.
        """
        with self.transaction() as txn:
            active_prefix = txn.note(_CATALOG_PREFIX, prefix or "")
            if prefix not in (None, active_prefix):
                raise ValueError(
                    f"The namespaces of {self.root} have the prefix {active_prefix!r}."
                )
            txn.set_note(_CATALOG_PREFIX, active_prefix)
        self.update_catalog()

    def update_catalog(self) -> None:
        """Point the catalog views at the latest version, if the tables are registered.

        Commits do this automatically. Call it in a new session whose catalog is not persistent.
        """
        with _catalog_lock:
            registered_version = None
            while (latest := self.snapshot()).version != registered_version:
                if (prefix := latest.note(_CATALOG_PREFIX)) is None:
                    return
                catalog.register_version(latest, self._versions_in_use()[0], prefix)
                registered_version = latest.version
                if not (
                    marker := self._versions
                    / _REGISTERED_MARKER_FILE.format(registered_version)
                ).exists():
                    marker.publish_text("")

    def superseded(self) -> Iterator[str]:
        """Yield data paths that neither the latest version nor any catalog view references.

        These include old, aborted and in-progress writes, and bronze files replaced by compaction.
        """
        snapshots = self._versions_in_use()
        for name in snapshots[-1].table_names():
            base = self.folder_of(name)
            referenced = {
                path.partition("/")[0] for s in snapshots for path in s.folders_of(name)
            }
            yield from (
                f"{base}/{folder}"
                for folder in base.glob("write=*")
                if folder not in referenced
            )
        bronze = snapshots[0].bronze
        referenced = {path for s in snapshots for path in s.bronze.compacted.paths}
        for folder in [*bronze.load_paths(0, bronze.compacted.loads), "merged/*"]:
            files = bronze.layer.glob(f"{folder}/*.parquet")
            yield from (
                f"{bronze.layer}/{f}"
                for f in files
                if referenced.isdisjoint({f, dirname(f)})
            )

    def _versions_in_use(self) -> list[Snapshot]:
        """Return the snapshots still in use, from oldest to latest.

        Views may still reference older snapshots after an interrupted catalog update.
        """
        snapshots = [self.snapshot()]
        while snapshots[0].note(_CATALOG_PREFIX) is not None:
            if (
                self._versions / _REGISTERED_MARKER_FILE.format(snapshots[0].version)
            ).exists():
                break
            snapshots.insert(0, self.snapshot(snapshots[0].version - 1))
        return snapshots

    def folder_of(self, table_name: str) -> ClusterPath:
        """Return the base path for all writes to a table."""
        return self.root / table_name.replace(".", "/")

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of all derived tables at the given version, by default the latest."""
        if version is None:
            return Snapshot(self, *self._latest())
        return Snapshot(self, version, self._entries_of(version))

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on exit, or commits nothing if the block raises."""
        version, entries = self._latest()
        txn = Transaction(self, version, dict(entries))
        yield txn
        if txn.changed:
            self._publish(txn, entries)
            self.update_catalog()

    def _latest(self) -> tuple[int, dict[str, Any]]:
        version = self._versions.count_numbered(_VERSION_FILE)
        return version, self._entries_of(version)

    def _entries_of(self, version: int) -> dict[str, Any]:
        return json.loads(self._version_file(version).read_text()) if version else {}

    def _version_file(self, version: int) -> ClusterPath:
        return self._versions / _VERSION_FILE.format(version)

    def _publish(self, txn: Transaction, base_entries: dict[str, Any]) -> None:
        """Commit with optimistic concurrency control. Jobs on unrelated tables do not conflict."""
        while True:
            version, entries = self._latest()
            conflicts = [
                key for key in txn.used if entries.get(key) != base_entries.get(key)
            ]
            if conflicts:
                raise ConcurrentWriteError(
                    f"Changed by another job: {', '.join(sorted(conflicts))}"
                )
            if self._version_file(version + 1).publish_text(
                json.dumps(entries | txn.changed)
            ):
                return


class Snapshot:
    """One version of the derived tables. It stays readable while newer ones are committed."""

    def __init__(self, lake: Lakehouse, version: int, entries: dict[str, Any]) -> None:
        self.lake = lake
        self.version = version
        self._entries = entries

    def note(self, key: str, default: Any = None) -> Any:
        """Return a metadata value committed with the tables, such as a job's high-water mark."""
        return self._entries.get(key, default)

    @property
    def bronze_layout(self) -> tuple[str | None, CompactedLoads]:
        """The locations of the bronze history and compacted loads."""
        return self.note(_HISTORY), CompactedLoads(*self.note(COMPACTED, ()))

    @property
    def bronze(self) -> Bronze:
        """The bronze table with this version's file layout, including all loads to date."""
        return Bronze(self.lake.spark, self.lake.root / "bronze", *self.bronze_layout)

    def table_names(self) -> list[str]:
        """The tables that have been built, such as ``gold.daily_pnl``."""
        return [
            name for name, entry in self._entries.items() if isinstance(entry, dict)
        ]

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self.note(table.name) is not None

    def schema_of(self, table_name: str) -> StructType:
        """Return the schema that the table was last written with."""
        entry = self.note(table_name)
        if entry is None:
            raise LookupError(f"{table_name} has not been built in {self.lake.root}.")
        return StructType.fromJson(entry["schema"])

    def folders_of(self, table_name: str) -> list[str]:
        """Return the table's data folders, as ``write=<id>/<partition>``."""
        return self.note(table_name, {}).get("folders", [])

    def partitions_of(self, table: Table) -> set[str]:
        """Return the table's partition paths."""
        return set(map(_partition_path, self.folders_of(table.name)))

    def has_layout(self, table: Table) -> bool:
        """Return whether the stored partitioning matches the table definition."""
        return self.note(table.name, {}).get("partition_by") == table.partition_by

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to the given partitions."""
        folders = self.folders_of(table.name)
        selected = [
            path
            for path in folders
            if partitions is None or _partition_path(path) in partitions
        ]
        return self._read_folders(table, selected)

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        spark = self.lake.spark
        schema = self.schema_of(table.name)
        if not folders:
            return spark.createDataFrame([], schema).limit(0)
        base = str(self.lake.folder_of(table.name))
        reader = spark.read.schema(schema).option("basePath", base)
        return reader.parquet(*(f"{base}/{folder}" for folder in folders)).select(
            schema.names
        )


class Transaction(Snapshot):
    """An uncommitted version. It reads its own writes, which others cannot see until commit."""

    def __init__(self, lake: Lakehouse, version: int, entries: dict[str, Any]) -> None:
        super().__init__(lake, version, entries)
        self.used: set[str] = set()
        self.changed: dict[str, Any] = {}

    def note(self, key: str, default: Any = None) -> Any:
        self.used.add(key)
        return super().note(key, default)

    def set_note(self, key: str, value: int | str | list | None) -> None:
        self._set(key, value)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without rewriting existing files."""
        self._write(table, df, kept=self.folders_of(table.name))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and return it as stored."""
        self._write(table, df, kept=[])
        return self.read(table)

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Collection[str]
    ) -> None:
        """Overwrite the given partitions, leaving all others untouched."""
        kept = [
            path
            for path in self.folders_of(table.name)
            if _partition_path(path) not in partitions
        ]
        self._write(table, df, kept)

    def merge_small_writes(self, table: Table, max_writes: int = 32) -> None:
        """Compact all but the largest writes in partitions with more than ``max_writes`` writes."""
        base = self.lake.folder_of(table.name)
        folders = self.folders_of(table.name)
        to_compact = []
        for _, group in groupby(sorted(folders, key=_partition_path), _partition_path):
            if len(writes := list(group)) > max_writes:
                writes.sort(key=lambda path: base.sizes(path)[path], reverse=True)
                to_compact += writes[max_writes // 4 :]
        if to_compact:
            self._write(
                table,
                self._read_folders(table, to_compact),
                sorted(set(folders) - set(to_compact)),
            )

    def _write(self, table: Table, df: DataFrame, kept: list[str]) -> None:
        base = self.lake.folder_of(table.name)
        folder = f"write=v{self.version + 1}-{uuid4().hex}"
        output_df = df.withColumns(table.partition_columns)
        if table.partition_by and not table.in_load_order:
            output_df = output_df.hint("rebalance", *table.partition_by)
        if table.sort_by:
            output_df = output_df.sortWithinPartitions(
                *table.partition_by, *table.sort_by
            )
        writer = output_df.write.options(**(_SORTED_PAGE_ROWS if table.sort_by else {}))
        writer.partitionBy(*table.partition_by).parquet(f"{base}/{folder}")
        new_folders = base.glob(
            "/".join([folder, *(f"{name}=*" for name in table.partition_by)])
        )
        metadata = {
            "schema": df.schema.jsonValue(),
            "partition_by": dict(table.partition_by),
        }
        self._set(table.name, metadata | {"folders": kept + new_folders})

    def _set(self, key: str, value: Any) -> None:
        if self.note(key) != value:
            self._entries[key] = self.changed[key] = value


def _partition_path(folder: str) -> str:
    return folder.partition("/")[2]
