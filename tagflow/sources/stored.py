"""Tables backed by plain Parquet folders.

Writes are atomic: each goes to a hidden folder that is renamed into place on completion, so an
interrupted job leaves the table unchanged. Appends and merges are idempotent by batch name, so a
job or stream can be safely restarted. Each table supports a single writer at a time.
"""

import json
import re
from collections.abc import Callable, Collection, Sequence
from itertools import pairwise, takewhile
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tagflow.schemas import BOOLEAN, STRING, require_columns
from tagflow.sources.catalog import file_table_sql, empty_table_sql
from tagflow.sources.folders import Folder, ManagedFolder
from tagflow.sources.tables import empty_table

DELETED = "deleted"

_PROPERTIES_FILE = "_properties.json"

# Folders published by this run, keyed by path. No other published folders are ever deleted.
_written: dict[str, ManagedFolder] = {}


def new_batch_name() -> str:
    """Generate a unique name for a batch that will not be replayed."""
    return uuid4().hex


def resolve_batch_name(batch: str | None) -> str:
    """Validate and return the batch name, or generate one if none is given."""
    if batch and not re.fullmatch(r"[\w.-]+", batch):
        raise ValueError(f"a batch name becomes a folder name, which {batch!r} cannot")
    return batch or new_batch_name()


class StoredTable:
    """A folder-backed table with a declared schema. Each write adds one subfolder."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.after_write: Callable[[], None] = lambda: None
        self._schema_checked = False

    def exists(self) -> bool:
        """Return whether the table has any committed writes."""
        return self.folder.holds_data()

    def check_schema(self) -> None:
        """Raise SchemaMismatch if the existing data lacks the declared columns."""
        if not self._schema_checked:
            newest_first = (
                self.folder / name for name in reversed(self.folder.names())
            )
            if latest_nonempty := next(filter(Folder.holds_data, newest_first), None):
                actual_schema = self.spark.read.parquet(latest_nonempty.path).schema
                require_columns(actual_schema, self.schema, latest_nonempty.path)
            self._schema_checked = True

    def rows_sql(self) -> str:
        """Return a SQL query for the current rows, suitable for a view definition."""
        if not self.exists():
            return empty_table_sql(self.schema)
        return f"SELECT {', '.join(self.schema.names)} FROM {file_table_sql('parquet', self.folder.uri)}"

    def _path(self, name: str) -> str:
        return f"{self.folder.path}/{name}"

    def _own(self, name: str) -> ManagedFolder | None:
        return _written.get(self._path(name))

    def _scan(self, schema: StructType, *paths: str) -> DataFrame:
        if not paths:
            return empty_table(self.spark, schema)
        self.check_schema()
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _write_hidden(
        self,
        rows: DataFrame,
        schema: StructType,
        not_null: Sequence[str] = (),
        **partitions: Column,
    ) -> tuple[ManagedFolder, int]:
        """Write rows to a hidden pending folder and return it with the row count.

        Raise ValueError if any expression in `not_null` evaluates to null.
        """
        self.check_schema()
        require_columns(rows.schema, schema, f"rows for {self.folder.path}")
        pending = ManagedFolder(self.folder, "_pending")
        observation = Observation()
        rows = rows.select(schema.names)
        if partitions:
            rows = rows.withColumns(partitions).hint("rebalance", *partitions)
        observed = rows.observe(
            observation, *(F.expr(f"count({e})").alias(e) for e in ("*", *not_null))
        )
        observed.write.partitionBy(list(partitions)).parquet(pending.path)
        if not pending.holds_data():
            return pending, 0
        counts = observation.get
        for expr in not_null:
            if counts[expr] < counts["*"]:
                pending.remove()
                raise ValueError(f"{expr} must not be null in {self.folder.path}")
        return pending, counts["*"]

    def _publish(self, pending: ManagedFolder, name: str) -> None:
        pending.publish(self.folder / name)
        _written[pending.path] = pending
        self.after_write()

    def _discard(self, name: str) -> None:
        if owned_folder := _written.pop(self._path(name), None):
            owned_folder.remove()


class AppendLog(StoredTable):
    """An append-only table with one subfolder per batch, readable by any Parquet reader."""

    _PREFIX = "batch="

    def batches(self) -> list[str]:
        """Return the names of the committed batches."""
        return [name.removeprefix(self._PREFIX) for name in self.folder.names()]

    def has_batch(self, batch: str) -> bool:
        """Return whether the batch exists in the table."""
        return (self.folder / f"{self._PREFIX}{batch}").exists()

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._scan(self.schema, *([self.folder.path] if self.exists() else []))

    def read_batches(self, batches: Collection[str]) -> DataFrame:
        """Read the given batches, skipping any that do not exist."""
        paths = [
            self._path(self._PREFIX + name) for name in batches if self.has_batch(name)
        ]
        return self._scan(self.schema, *paths)

    def with_batches(self) -> DataFrame:
        """Read all rows, including the `batch` partition column."""
        partitioned_schema = StructType(list(self.schema)).add("batch", STRING)
        if not self.exists():
            return empty_table(self.spark, partitioned_schema)
        return self.spark.read.schema(partitioned_schema).parquet(self.folder.path)

    def stream(self) -> DataFrame:
        """Read all batches as a stream. Processed batches may be deleted while it runs."""
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._path(f"{self._PREFIX}*"))

    def append(self, rows: DataFrame, batch: str | None = None) -> int:
        """Append rows and return the number written. Skips empty or already committed batches."""
        batch = resolve_batch_name(batch)
        if self.has_batch(batch):
            self.after_write()
            return 0
        pending, count = self._write_hidden(rows, self.schema)
        if count:
            self._publish(pending, self._PREFIX + batch)
        else:
            pending.remove()
        return count

    def discard_before(self, batch: str) -> None:
        """Delete the batches written by this run whose names sort before `batch`."""
        for name in self.batches():
            if name < batch:
                self._discard(self._PREFIX + name)


class _Version(NamedTuple):
    number: str
    kind: str
    batch: str

    @property
    def name(self) -> str:
        return ".".join(self)

    def only_copies(self, before: "_Version") -> bool:
        """Return whether this is a post-merge compaction snapshot, which changes no rows."""
        return (before.kind, self.kind, before.batch) == ("changes", "full", self.batch)


def _versions_since_last_snapshot(versions: Sequence[_Version]) -> Sequence[_Version]:
    return versions[
        max((i for i, v in enumerate(versions) if v.kind == "full"), default=0) :
    ]


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key: a full snapshot followed by change sets.

    A merge writes only the changed rows, and the table is compacted into a new snapshot every
    `max_change_sets` merges. `key` holds SQL expressions over the columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        max_change_sets: int = 24,
    ):
        super().__init__(spark, path, schema)
        self.key = tuple(key)
        self.max_change_sets = max_change_sets
        self._change_schema = StructType(list(schema)).add(DELETED, BOOLEAN)

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return list(dict.fromkeys(version.batch for version in self._versions()))

    def last_batch(self) -> str:
        """Return the latest batch name, or an empty string before the first write."""
        return next((version.batch for version in reversed(self._versions())), "")

    def has_batch(self, batch: str) -> bool:
        """Return whether the batch exists in the table. No-op batches are never committed."""
        return batch in self.batches()

    def version(self) -> str:
        """Return the current version ID, or an empty string before the first write."""
        return next((version.number for version in reversed(self._versions())), "")

    def merges_after(self, version: str) -> list[str] | None:
        """Return the batches merged after `version`.

        Return None if that version is not retained or the table has since been overwritten.
        """
        retained = [
            v
            for v in self._versions()[len(self._superseded()) :]
            if v.number >= version
        ]
        newer = [
            curr for prev, curr in pairwise(retained) if not curr.only_copies(prev)
        ]
        if (
            not retained
            or retained[0].number != version
            or any(v.kind == "full" for v in newer)
        ):
            return None
        return [v.batch for v in newer]

    def properties(self) -> dict:
        """Return the table properties, which writers commit atomically with the data."""
        for version in self._versions()[-1:]:
            if (
                properties_file := self.folder / version.name / _PROPERTIES_FILE
            ).exists():
                return json.loads(properties_file.read_text())
        return {}

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current rows, or the table as it was just prior to batch `before`."""
        versions = _versions_since_last_snapshot(self._versions(before))
        if len(versions) < 2:
            return self._scan(
                self.schema, *(self._path(version.name) for version in versions)
            )
        self.check_schema()
        return self.spark.sql(self.rows_sql(before))

    def rows_sql(self, before: str | None = None) -> str:
        names = [
            version.name
            for version in _versions_since_last_snapshot(self._versions(before))
        ]
        if not names:
            return empty_table_sql(self.schema)
        columns = ", ".join(self.schema.names)
        key = f"struct({', '.join(self.key)})"
        snapshot, *change_sets = (
            file_table_sql("parquet", f"{self.folder.uri}/{name}") for name in names
        )
        snapshot_sql = f"SELECT {columns} FROM {snapshot}"
        if not change_sets:
            return snapshot_sql
        changes_sql = " UNION ALL ".join(
            f"SELECT *, {key} AS _key, {index} AS _number FROM {change_set}"
            for index, change_set in enumerate(change_sets)
        )
        return f"""
            WITH changes AS ({changes_sql})
            {snapshot_sql} ANTI JOIN (SELECT _key FROM changes) ON {key} = _key
            UNION ALL
            SELECT {columns}
            FROM (SELECT *, row_number() OVER (PARTITION BY _key ORDER BY _number DESC) AS _age
                  FROM changes)
            WHERE _age = 1 AND NOT {DELETED}"""

    def changes(self, batch: str) -> DataFrame:
        """Read the rows written by a batch, with `deleted` distinguishing deletes from upserts."""
        names = [version.name for version in self._versions() if version.batch == batch]
        return self._scan(self._change_schema, *map(self._path, names[:1])).fillna(
            {DELETED: False}
        )

    def replace(
        self, rows: DataFrame, batch: str | None = None, properties: dict | None = None
    ) -> int:
        """Overwrite the table with `rows` and return the row count.

        Existing properties are preserved unless `properties` is given.
        """
        return self._store(rows, "full", resolve_batch_name(batch), properties)

    def merge(
        self,
        rows: DataFrame,
        batch: str | None = None,
        deleted: Column | None = None,
        properties: dict | None = None,
    ) -> int:
        """Upsert rows by key, deleting the keys of rows where `deleted` is true.

        Return the number of rows written, or 0 if the batch is already committed.
        """
        batch = resolve_batch_name(batch)
        if self.has_batch(batch):
            self.after_write()
            return 0
        changes = rows.withColumn(DELETED, lit(False) if deleted is None else deleted)
        if not self.exists():
            return self.replace(changes.filter(~col(DELETED)), batch, properties)
        count = self._store(changes, "changes", batch, properties)
        if len(_versions_since_last_snapshot(self._versions())) > self.max_change_sets:
            self.replace(self.read(), self.last_batch())
        return count

    def superseded_paths(self) -> list[str]:
        """Return the paths of obsolete versions, which predate the two latest snapshots."""
        return [self._path(version.name) for version in self._superseded()]

    def _superseded(self) -> Sequence[_Version]:
        versions = self._versions()
        for _ in ("current", "previous"):
            versions = versions[
                : len(versions) - len(_versions_since_last_snapshot(versions))
            ]
        return versions

    def _versions(self, before: str | None = None) -> list[_Version]:
        versions = (_Version(*name.split(".", 2)) for name in self.folder.names())
        return list(takewhile(lambda version: version.batch != before, versions))

    def _store(
        self, rows: DataFrame, kind: str, batch: str, properties: dict | None
    ) -> int:
        schema = self.schema if kind == "full" else self._change_schema
        old_properties = self.properties()
        properties = old_properties if properties is None else properties
        pending, count = self._write_hidden(rows, schema, self.key)
        if kind == "changes" and not count and properties == old_properties:
            pending.remove()
            return 0
        if not pending.holds_data():
            empty_table(self.spark, schema).write.parquet(pending.path, mode="append")
        if properties:
            (pending / _PROPERTIES_FILE).write_text(json.dumps(properties))
        next_version = max(
            (int(version.number) + 1 for version in self._versions()), default=0
        )
        self._publish(pending, _Version(f"{next_version:010d}", kind, batch).name)
        for version in self._superseded():
            self._discard(version.name)
        return count
