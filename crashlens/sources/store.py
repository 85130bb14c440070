"""A versioned Parquet table store with atomic multi-table commits.

Spark writes every change to a new folder under ``tables/``. It becomes visible when a numbered
manifest under ``versions/`` lists it. Nothing is overwritten, so jobs can be interrupted safely
and readers get snapshot isolation. Only one writer at a time is supported.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Sequence
from threading import Lock
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import StructType

from crashlens.operators.dedupe import first_per_key
from crashlens.operators.frames import union_all
from crashlens.operators.joins import lookup_join, prune_by_keys
from crashlens.sources.files import FileSystem, escape_glob

# Number of folders merged per compaction of a frequently updated table.
FOLDERS_PER_MERGE = 16


def _with_change_columns(schema: StructType) -> StructType:
    """Add the upsert metadata columns: a change sequence number and a tombstone flag."""
    return (
        StructType([*schema.fields])
        .add("_change", "integer")
        .add("_removed", "boolean")
    )


def _get_latest_records(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return first_per_key(rows, key, ["_change DESC NULLS LAST"])


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter("_removed IS NULL").drop("_change", "_removed")


class TableStore:
    """The latest committed snapshot of the tables under ``root``, plus this instance's changes.

    ``log`` names the manifest log, so a job can checkpoint its progress separately from what
    readers see. ``notes`` holds small metadata values that are committed with the tables.
    """

    def __init__(self, spark: SparkSession, root: str, log: str = "versions"):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log = log
        self._files = FileSystem(spark, root)
        self._lock = Lock()
        self._written: list[str] = []
        self.version = self._latest_version()
        self.tables: dict[str, dict[str, Any]] = {}
        self.notes: dict[str, Any] = {}
        if self.version:
            manifest = json.loads(self._files.first_line(self._manifest(self.version)))
            self.tables = manifest["tables"]
            self.notes = manifest["notes"]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, relative to the root."""
        return self.tables[name]["folders"] if name in self else []

    def read(
        self, name: str, matching: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read a table, optionally filtered by the keys in ``matching`` and a ``where`` predicate.

        Both filters apply to every stored version of a row before deduplication. If ``where``
        matches an old version, it must therefore also match all newer ones.
        """
        if name not in self:
            raise FileNotFoundError(f"{self.root} holds no table {name}")
        entry = self.tables[name]
        schema = StructType.fromJson(entry["schema"])
        key = entry.get("upsert_key")
        if key and matching is None and where is None:
            return self._current(schema, entry["folders"], key)
        rows = self.scan(
            _with_change_columns(schema) if key else schema, entry["folders"]
        )
        if where is not None:
            rows = rows.filter(where | isnotnull("_removed") if key else where)
        if matching is not None:
            keys = matching.distinct()
            candidates = prune_by_keys(rows, matching)
            rows = candidates.join(keys, keys.columns, "left_semi").selectExpr(
                *rows.columns
            )
        return _drop_tombstones(_get_latest_records(rows, key)) if key else rows

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace a table's contents with ``rows`` and return the stored rows."""
        self.define(name, rows.schema, [self.write(name, rows, partition_by)])
        stored = self.read(name)
        return stored.select(*rows.columns) if partition_by else stored

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to a table, creating it if needed, and return the newly stored rows."""
        if self.tables.get(name, {}).get("upsert_key"):
            raise ValueError(f"{name} is kept by upserts and cannot be appended to")
        folder = self.write(name, rows)
        self._add_folder(name, folder, rows.schema)
        return self.scan(rows.schema, [folder])

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``rows`` by key, delete the ``removed`` keys and return the upserted rows.

        Only the delta is written, sorted by key; ``read`` selects the latest record for each key.
        """
        if not self.folders(name):
            return self.replace(name, rows.sortWithinPartitions(*key))
        tombstones = (
            [] if removed is None else [removed.withColumn("_removed", lit(True))]
        )
        delta = union_all([rows, *tombstones]).withColumn(
            "_change", lit(self._changes(name))
        )
        folder = self.write(name, delta.sortWithinPartitions(*key))
        self._add_folder(name, folder, rows.schema, key)
        return _drop_tombstones(self.scan(_with_change_columns(rows.schema), [folder]))

    def write(self, name: str, rows: DataFrame, partition_by: str | None = None) -> str:
        """Write rows to a new folder, which is not part of a table until ``define`` registers it."""
        folder = f"tables/{name}/{uuid4().hex[:16]}"
        self._written.append(folder)
        rows.write.parquet(f"{self.root}/{folder}", partitionBy=partition_by)
        return folder

    def discard_uncommitted(self) -> None:
        """Delete this instance's uncommitted folders, including partial writes."""
        committed = TableStore(self.spark, self.root, self._log)._used_folders()
        for folder in set(self._written) - committed:
            self._files.delete(f"{self.root}/{folder}")

    def write_parts(
        self, name: str, rows: DataFrame, partition_col: str
    ) -> dict[str, str]:
        """Like ``write``, but partitioned. Return the folders keyed by partition value string."""
        folder = self.write(name, rows.withColumn("part", col(partition_col)), "part")
        return {
            unquote(partition.removeprefix("part=")): f"{folder}/{partition}"
            for partition in self._files.names(f"{self.root}/{folder}")
            if partition.startswith("part=")
        }

    def scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        """Read the columns in ``schema`` from the given data folders."""
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [escape_glob(f"{self.root}/{folder}") for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)

    def ensure(self, name: str, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if name not in self:
            self.define(
                name,
                StructType.fromDDL(schema) if isinstance(schema, str) else schema,
                [],
            )

    def define(
        self, name: str, schema: StructType, folders: Sequence[str], **metadata: Any
    ) -> None:
        """Register a table's schema, data folders and additional metadata."""
        with self._lock:
            self.tables[name] = {
                "schema": schema.jsonValue(),
                "folders": [*folders],
                **metadata,
            }

    def commit(self, **notes: Any) -> None:
        """Commit all changes atomically. Fails if another writer committed in the meantime."""
        with self._lock:
            self.notes.update(notes)
            manifest = json.dumps({"tables": self.tables, "notes": self.notes})
            self._files.publish(self._manifest(self.version + 1), manifest.encode())
            self.version += 1
            for folder in self._used_folders().intersection(self._written):
                self._written.remove(folder)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from old versions and interrupted jobs, for manual cleanup."""
        referenced = self._used_folders()
        all_paths = self._files.glob(f"{escape_glob(self.root)}/tables/*/*")
        return [
            path
            for path in all_paths
            if "/".join(path.split("/")[-3:]) not in referenced
        ]

    def _used_folders(self) -> set[str]:
        referenced = (folder for name in self.tables for folder in self.folders(name))
        return {"/".join(folder.split("/")[:3]) for folder in referenced}

    def _current(
        self, schema: StructType, folders: Sequence[str], key: Sequence[str]
    ) -> DataFrame:
        """Merge the latest change per key into the base data. Only the deltas are deduplicated."""
        deltas = self.scan(_with_change_columns(schema), folders[1:])
        base = lookup_join(
            self.scan(schema, folders[:1]), deltas.select(*key), key, "left_anti"
        )
        return _drop_tombstones(_get_latest_records(deltas, key)).unionByName(base)

    def _changes(self, name: str) -> int:
        """Return the number of appends or upserts since a table was last replaced."""
        return self.tables.get(name, {}).get("changes", 0)

    def _add_folder(
        self, name: str, folder: str, schema: StructType, key: Sequence[str] = ()
    ) -> None:
        """Add a delta folder and run tiered compaction, ``FOLDERS_PER_MERGE`` folders at a time.

        A stream can thus run for years with a few dozen folders, rewriting each row a few times.
        Upsert deltas with more rows than the base are compacted into it, which drops deleted keys.
        """
        folders = [*self.folders(name), folder]
        change_count = changes_at_level = self._changes(name) + 1
        if key and change_count % FOLDERS_PER_MERGE == 0:
            if (
                self.scan(schema, folders[1:]).count()
                > self.scan(schema, folders[:1]).count()
            ):
                self.replace(name, self._current(schema, folders, key).orderBy(*key))
                return
        while changes_at_level % FOLDERS_PER_MERGE == 0:
            recent = slice(-FOLDERS_PER_MERGE, None)
            rows = self.scan(
                _with_change_columns(schema) if key else schema, folders[recent]
            )
            folders[recent] = [
                self.write(
                    name, _get_latest_records(rows, key).orderBy(*key) if key else rows
                )
            ]
            changes_at_level //= FOLDERS_PER_MERGE
        self.define(name, schema, folders, changes=change_count, upsert_key=[*key])

    def _manifest(self, version: int) -> str:
        return f"{self.root}/{self._log}/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Version numbers are contiguous, so there is no need to list every manifest.
        """

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._manifest(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
