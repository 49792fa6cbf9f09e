"""File-based table store with schema enforcement and atomic multi-table commits.

Overwriting files in place leaves the warehouse partially loaded if a job fails. Instead, Spark always writes to
a new subfolder, and the job commits by adding a small release manifest that lists the active subfolders::

    <store>/_releases/0000000007.json
    <store>/<table>/write=<id>/[<partition>=<value>/]part-...

Readers see the previous release until the commit, and a failed job leaves only unreferenced files.
These are deleted only by the run that wrote them; ``Store.leftovers`` lists the rest.
"""

from __future__ import annotations

import json
import threading
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import cached_property
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from ledgerstar.operators.frames import literal_rows
from ledgerstar.runtime.files import Folder
from ledgerstar.runtime.scratch import observe_metrics

RELEASES_DIR = "_releases"
_MAX_RETAINED_RELEASES = 10
# The tier prefix records how many times a write's rows have been compacted.
_TIER_PREFIXES = [f"write=t{tier}-" for tier in range(8)]
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A zero-row write, outside any release, that lets SQL readers infer the schema of an empty table.
LAYOUT_DIR = "write=layout"
_publish_lock = threading.Lock()


class SchemaMismatchError(TypeError):
    """A DataFrame or stored table does not match the declared schema."""


class ReleaseConflictError(RuntimeError):
    """A concurrent job modified the same data while this job was writing."""


@dataclass(frozen=True)
class Table:
    """A table definition. ``columns`` is a DDL schema string and ``key`` lists the upsert key columns."""

    name: str
    columns: str
    key: Sequence[str] = ()
    partition: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def types(self) -> dict[str, str]:
        """Mapping of column name to declared type, in schema order."""
        return {
            column.name: column.dataType.simpleString()
            for column in StructType.fromDDL(self.columns)
        }

    def cast(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns from ``rows`` and cast them to the declared types."""
        return rows.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.types.items()
            )
        )

    def require(self, types: Mapping[str, str]) -> None:
        """Raise ``SchemaMismatchError`` unless ``types`` matches the declared columns and types."""
        if types != self.types:
            differences = sorted(set(types.items()) ^ set(self.types.items()))
            raise SchemaMismatchError(
                f"{self.name} differs from its declaration in {differences}"
            )


@dataclass(frozen=True)
class WriteResult:
    """The row count and requested aggregates of a write, plus a callable that reads the data back."""

    rows: int
    measures: Mapping[str, object]
    read: Callable[[], DataFrame]


class Store:
    """A collection of tables under one root path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def latest(self) -> Snapshot:
        """Return a snapshot of the latest release. Use a single snapshot for consistent reads across tables."""
        manifests = self.folder.names(RELEASES_DIR)
        if not manifests:
            return Snapshot(self, 0, {}, {})
        version = int(manifests[-1].removesuffix(".json"))
        return Snapshot(
            self, version, **json.loads(self.folder.read_text(_release_file(version)))
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot, which later releases do not affect. Empty if never written."""
        return self.latest().read(table)

    def replace(self, table: Table, rows: DataFrame, **measures: Column) -> WriteResult:
        """Overwrite the table with ``rows`` and commit."""
        with self.publish(free_replaced=True) as release:
            return release.replace(table, rows, **measures)

    @contextmanager
    def publish(self, free_replaced: bool = False) -> Iterator[Release]:
        """Stage changes to any tables and commit them atomically, unless the block raises. See also ``free``."""
        release = Release(self.latest())
        yield release
        release.commit()
        if free_replaced:
            self.free(release.retired())

    def free(self, retired_folders: Sequence[str]) -> list[str]:
        """Delete a committed release's ``retired_folders`` that this run wrote, and return the remaining paths."""
        return [
            self.folder.path(name)
            for name in retired_folders
            if not self.folder.discard(name)
        ]

    def leftovers(self) -> list[str]:
        """List store-relative folders not referenced by the latest release, including in-progress writes."""
        unreferenced = []
        for table, entry in self.latest().tables.items():
            active_folders = {LAYOUT_DIR, *entry["folders"]}
            referenced_writes = {folder.partition("/")[0] for folder in active_folders}
            for write_dir in self.folder.names(table):
                if write_dir not in referenced_writes:
                    unreferenced.append(f"{table}/{write_dir}")
                elif write_dir not in active_folders:
                    partitions = (
                        f"{write_dir}/{name}"
                        for name in self.folder.names(f"{table}/{write_dir}")
                    )
                    unreferenced += [
                        f"{table}/{name}"
                        for name in partitions
                        if name not in active_folders
                    ]
        return unreferenced

    def scan(
        self, table: Table, folders: Sequence[str], *extra_exprs: str
    ) -> DataFrame:
        """Read the given ``folders`` of a table, selecting its columns followed by the SQL ``extra_exprs``."""
        if not folders:
            return literal_rows(self.spark, table.columns, [])
        base_path = self.folder.path(table.name)
        reader = (
            self.spark.read.format(table.format)
            .schema(table.columns)
            .options(**table.options)
        )
        if table.partition:
            reader = reader.option("basePath", base_path)
        return reader.load([f"{base_path}/{name}" for name in folders]).selectExpr(
            *table.types, *extra_exprs
        )


@dataclass(frozen=True)
class Snapshot:
    """A store's tables as of one release. ``notes`` holds metadata committed with them, such as source offsets."""

    store: Store
    number: int
    tables: Mapping[str, dict]
    notes: Mapping[str, object]

    def holds(self, table: Table) -> bool:
        """Return whether the table exists in this snapshot, even if it is empty."""
        return table.name in self.tables

    def declared(self) -> list[Table]:
        """Return each table's definition as recorded by its last writer."""
        return [Table(**entry["declaration"]) for entry in self.tables.values()]

    def read(self, table: Table) -> DataFrame:
        """Read the table as of this release. Empty if never written."""
        self.confirm(table)
        return self.store.scan(table, self.folders(table.name))

    def paths(self, table: Table) -> list[str]:
        """Return the full paths of the table's data folders, for external readers."""
        return [
            self.store.folder.path(f"{table.name}/{name}")
            for name in self.folders(table.name)
        ]

    def folders(self, table_name: str) -> list[str]:
        """Return the active folders, relative to the table root."""
        return self.tables[table_name]["folders"] if table_name in self.tables else []

    def confirm(self, table: Table) -> None:
        """Raise ``SchemaMismatchError`` if the declared schema differs from the stored one."""
        stored_table = (
            Table(**self.tables[table.name]["declaration"])
            if self.holds(table)
            else table
        )
        if stored_table.columns != table.columns:
            table.require(stored_table.types)


class Release:
    """Staged changes that become visible on commit. Different tables may be written from different threads."""

    def __init__(self, base: Snapshot):
        self.spark = base.store.spark
        self.notes = dict(base.notes)
        self._base = base
        self._store = base.store
        self._tables: dict[str, Table] = {}
        self._added: dict[str, list[str]] = defaultdict(list)
        self._retired: dict[str, set[str]] = defaultdict(set)
        self._exclusive: set[str] = set()

    def declare(self, table: Table) -> None:
        """Register the table's schema, validating it against the stored schema if there is one."""
        if table.name not in self._tables:
            self._base.confirm(table)
            self._tables[table.name] = table

    def append(self, table: Table, rows: DataFrame, **measures: Column) -> WriteResult:
        """Append ``rows``, which must match the declared schema, and compute ``measures`` during the write."""
        return self._write(table, rows, _TIER_PREFIXES[0], measures)

    def clear(self, table: Table) -> None:
        """Truncate the table and replace its definition."""
        self._tables[table.name] = table
        self._exclusive.add(table.name)
        self._retired[table.name].update(self._folders(self._base, table.name))

    def replace(self, table: Table, rows: DataFrame, **measures: Column) -> WriteResult:
        """Overwrite the table with ``rows``."""
        self.clear(table)
        return self.append(table, rows, **measures)

    def drop_partitions(
        self, table: Table, predicate: Callable[[str | None], bool]
    ) -> None:
        """Drop the partitions whose string value satisfies ``predicate``, leaving the others unchanged."""
        self.declare(table)
        folders = self._folders(self._base, table.name)
        self._retired[table.name].update(
            name for name in folders if predicate(parse_partition_value(name))
        )

    def upsert(self, table: Table, rows: DataFrame, **measures: Column) -> WriteResult:
        """Insert ``rows``, which must be unique by key, replacing existing rows with the same key.

        Existing keys are scanned only within the range of the new keys, so Parquet statistics can skip data.
        Only folders with a match are rewritten, so upserting increasing keys costs little more than an append.
        """
        self._exclusive.add(table.name)
        existing_folders = self._folders(self._base, table.name)
        leading_key = col(table.key[0])
        # Collect the bounds as strings, since Python cannot represent every date that Spark can.
        bounds = {
            "_lowest": F.min(leading_key).cast("string"),
            "_highest": F.max(leading_key).cast("string"),
        }
        result = self.append(table, rows, **bounds, **measures)
        if not existing_folders or not result.rows:
            return result

        key_range = (
            lit(result.measures[bound]).cast(table.types[table.key[0]])
            for bound in bounds
        )
        new_keys_df = result.read().selectExpr(
            *(f"{key} AS _new_{key}" for key in table.key)
        )
        join_condition = [col(key).eqNullSafe(col(f"_new_{key}")) for key in table.key]
        matched_df = (
            self._store.scan(
                table,
                existing_folders,
                "regexp_extract(_metadata.file_path, '.*/(write=.*)/', 1) AS _folder",
            )
            .filter(leading_key.between(*key_range) | leading_key.isNull())
            .join(new_keys_df, join_condition, "semi")
        )
        # Safe to collect: at most one row per folder in the release manifest.
        matched_folders = [
            unquote(row[0]) for row in matched_df.select("_folder").distinct().collect()
        ]
        if matched_folders:
            self.append(
                table,
                self._store.scan(table, matched_folders).join(
                    new_keys_df, join_condition, "anti"
                ),
            )
            self._retired[table.name].update(matched_folders)
        return result

    def compact(self, table: Table, at_least: int) -> None:
        """Merge each tier that reaches ``at_least`` writes into one next-tier write, to limit the folder count."""
        for tier, next_tier in pairwise(_TIER_PREFIXES):
            folders = [
                name
                for name in self._folders(self._base, table.name)
                if name.startswith(tier)
            ]
            if len({name.partition("/")[0] for name in folders}) >= at_least:
                partition_cols = [table.partition] if table.partition else []
                self._write(
                    table,
                    self._store.scan(table, folders).hint("rebalance", *partition_cols),
                    next_tier,
                    {},
                )
                self._retired[table.name].update(folders)

    def commit(self) -> None:
        """Commit all staged changes atomically. ``Store.publish`` calls this at the end of its block."""
        if not self._tables and self.notes == self._base.notes:
            return
        folder = self._store.folder
        with _publish_lock:
            while True:
                latest = self._store.latest()
                manifest_path = _release_file(latest.number + 1)
                if folder.create_text(
                    manifest_path, json.dumps(self._on_top_of(latest))
                ):
                    break
                if not folder.exists(manifest_path):
                    raise OSError(f"cannot publish to {folder.root}")
        folder.discard(_release_file(latest.number - _MAX_RETAINED_RELEASES))

    def retired(self) -> list[str]:
        """List the store-relative folders that this release removes from the manifest."""
        return [
            f"{table}/{name}"
            for table, names in self._retired.items()
            for name in sorted(names)
        ]

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        tier_prefix: str,
        measures: Mapping[str, Column],
    ) -> WriteResult:
        table.require(dict(rows.dtypes))
        self.declare(table)
        folder = self._store.folder
        path = folder.reserve(f"{table.name}/{tier_prefix}")
        rows, get_metrics = observe_metrics(
            rows.selectExpr(*table.types), _rows=count("*"), **measures
        )
        writer = rows.write.format(table.format).options(**table.options)
        (writer.partitionBy(table.partition) if table.partition else writer).save(
            folder.path(path)
        )

        metrics = get_metrics()
        write_dir = path.rpartition("/")[2]
        folders = (
            [f"{write_dir}/{partition}" for partition in folder.names(path)]
            if table.partition
            else [write_dir]
        )
        self._added[table.name] += folders
        return WriteResult(
            metrics.pop("_rows"), metrics, lambda: self._store.scan(table, folders)
        )

    def _folders(self, snapshot: Snapshot, table: str) -> list[str]:
        return [
            name
            for name in snapshot.folders(table) + self._added[table]
            if name not in self._retired[table]
        ]

    def _on_top_of(self, latest: Snapshot) -> dict:
        """Build the next manifest from ``latest``. Only appends and partition changes merge with concurrent writes."""
        tables = dict(latest.tables)
        for name, table in self._tables.items():
            base_dirs = set(self._base.folders(name))
            latest_dirs = set(latest.folders(name))
            if (name in self._exclusive and base_dirs != latest_dirs) or self._retired[
                name
            ] & (base_dirs - latest_dirs):
                raise ReleaseConflictError(
                    f"another job changed {name} in {self._store.folder.root}"
                )
            tables[name] = {
                "declaration": asdict(table),
                "folders": self._folders(latest, name),
            }
        if self._base.notes not in (self.notes, latest.notes):
            raise ReleaseConflictError(
                f"another job recorded progress in {self._store.folder.root}"
            )
        return {
            "tables": tables,
            "notes": latest.notes if self.notes == self._base.notes else self.notes,
        }


def parse_partition_value(folder: str) -> str | None:
    """Return a table folder's partition value as a string, or None if it is null or absent."""
    value = folder.partition("/")[2].partition("=")[2]
    return None if value in ("", NULL_PARTITION) else unquote(value)


def _release_file(version: int) -> str:
    return f"{RELEASES_DIR}/{version:010d}.json"
