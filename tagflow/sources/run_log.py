"""The log of artist observations: an append-only folder of entries, each partitioned by run date.

    artists_raw/entry=0000000001_append_initial/run_date=2025-03-01/
                entry=0000000002_correction_9f/run_date=2025-03-01/   the partition's retained rows
                entry=0000000002_correction_9f/_standing/             best row per affected artist

A partition (`part`) is one run date within one entry. A correction deletes rows by rewriting only
the partitions that contain them, so the log keeps its path and streaming readers keep running.
"""

import json
from collections.abc import Collection, Iterator, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    split_part,
    substring,
    substring_index,
)
from pyspark.sql.types import StructType

from tagflow.functions.times import utc_date
from tagflow.schemas import ARTISTS_RAW, DATE, STRING, columns
from tagflow.sources.catalog import empty_table_sql, quoted
from tagflow.sources.folders import Folder, ManagedFolder
from tagflow.sources.stored import StoredTable, resolve_batch_name, new_batch_name
from tagflow.sources.tables import empty_table

# Extra columns added when the log is read as a stream.
POSITION = "log_position"
RESETS = "resets"

_APPEND, _CORRECTION = "append", "correction"
_MARK = "_run_log"
_STANDING = "_standing"
_REPLACES = "_replaces.json"
_PARTITIONED_LOG_SCHEMA = StructType(
    [*ARTISTS_RAW, *columns(entry=STRING, run_date=DATE)]
)
_POSITION_SQL = "CAST(substring(entry, 1, 10) AS BIGINT)"
_PART_SQL = "concat(substring(entry, 1, 10), '/run_date=', CAST(run_date AS STRING))"


class ConcurrentLogWriteError(RuntimeError):
    """Raised when an entry is committed while a correction is being prepared."""


class _Entry(NamedTuple):
    position: int
    kind: str
    batch: str

    @classmethod
    def parse(cls, name: str) -> "_Entry":
        position, kind, batch = name.removeprefix("entry=").split("_", 2)
        return cls(int(position), kind, batch)

    @property
    def name(self) -> str:
        return f"entry={self.position:010d}_{self.kind}_{self.batch}"


class RunLog(StoredTable):
    """The persisted run log. Entries have 1-based positions in commit order."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ARTISTS_RAW)
        self._listed: tuple[list[_Entry], DataFrame] | None = None

    @staticmethod
    def lies_in(folder: Folder) -> bool:
        """Return whether the folder contains a run log, even an empty one."""
        return (folder / _MARK).exists()

    @classmethod
    def behind(cls, stream: DataFrame) -> "RunLog | None":
        """Return the run log that a stream reads from, or None if it has another source."""
        if POSITION not in stream.columns:
            return None
        return cls(stream.sparkSession, stream.schema[POSITION].metadata["log"])

    def create(self) -> None:
        """Create the log folder if it does not exist."""
        (self.folder / _MARK).create()

    def batches(self) -> list[str]:
        """Return the appended batch names, oldest first. Corrections do not affect this list."""
        return [entry.batch for entry in self._entries() if entry.kind == _APPEND]

    def has_batch(self, batch: str) -> bool:
        """Return whether the batch was ever appended."""
        return batch in self.batches()

    def position(self) -> int:
        """Return the position of the latest entry, or 0 if the log is empty."""
        return max((entry.position for entry in self._entries()), default=0)

    def last_correction(self) -> int:
        """Return the position of the latest correction, or 0 if there is none."""
        return _last_correction_position(self._entries())

    def read(self) -> DataFrame:
        """Read all current rows."""
        return self._placed().select(self.schema.names)

    def read_dates(self, start_date: date, end_date: date) -> DataFrame:
        """Read rows of runs that started in an inclusive UTC date range, with partition pruning."""
        in_range = col("run_date").between(start_date, end_date)
        return self._placed().filter(in_range).select(self.schema.names)

    def read_entries(self, after: int, as_of: int) -> DataFrame:
        """Read rows from entry positions in (`after`, `as_of`], ignoring later corrections."""
        return (
            self._placed(as_of)
            .filter(f"{_POSITION_SQL} > {after}")
            .select(self.schema.names)
        )

    def read_batches(self, batches: Collection[str]) -> DataFrame:
        """Read the given batches, excluding partitions superseded by a correction."""
        names = [
            e.name.removeprefix("entry=") for e in self._entries() if e.batch in batches
        ]
        return self._placed().filter(col("entry").isin(names)).select(self.schema.names)

    def with_parts(self) -> DataFrame:
        """Read all current rows with a `part` column. Filtering on it prunes partitions."""
        return self._placed().selectExpr(*self.schema.names, f"{_PART_SQL} AS part")

    def rows_sql(self) -> str:
        entries = self._entries()
        replaced = self._replaced(entries)
        if all(partition in replaced for partition, _, _ in self._parts(entries[::-1])):
            return empty_table_sql(self.schema)
        # Include future appends but not future corrections, which would duplicate rows from the
        # partitions they replace.
        is_append = f"split_part(entry, '_', 2) = '{_APPEND}'"
        is_visible = f"({is_append} OR {_POSITION_SQL} <= {entries[-1].position})"
        return (
            f"{super().rows_sql()} WHERE {is_visible} AND {_is_current_sql(replaced)}"
        )

    def stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the log as a stream that includes all future appends and corrections.

        Each row carries the `log_position` of its entry. A correction re-emits its retained rows,
        plus one row with `resets` set for each affected artist. That row invalidates the artist's
        rows from earlier positions and holds the best remaining record, or only the artist name.
        """
        self.create()
        entries = self._entries()
        # Missing files are safe to ignore: one is only deleted once a correction holds its
        # retained rows.
        reader = self.spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        rows = reader.parquet(f"{self.folder.path}/entry=*/{{run_date=*,{_STANDING}}}")

        relative_path = substring_index("_metadata.file_path", "/", -3)
        position = substring(relative_path, len("entry=") + 1, 10)
        subfolder = split_part(relative_path, lit("/"), lit(2))
        metadata = {
            "log": self.folder.uri,
            "last_correction": _last_correction_position(entries),
        }
        is_replaced = concat_ws("/", position, subfolder).isin(
            sorted(self._replaced(entries))
        )
        return rows.filter(~is_replaced).select(
            *self.schema.names,
            position.cast("long").alias(POSITION, metadata=metadata),
            (subfolder == _STANDING).alias(RESETS),
        )

    def append(self, rows: DataFrame, batch: str | None = None) -> int:
        """Append rows and return the number written. Skips empty or already committed batches."""
        batch = resolve_batch_name(batch)
        if self.has_batch(batch):
            self.after_write()
            return 0
        pending, count = self._write_by_date(rows)
        if count:
            self._publish(pending, _Entry(self.position() + 1, _APPEND, batch).name)
        else:
            pending.remove()
        return count

    def correct(
        self, partitions: Sequence[str], retained: DataFrame, resets: DataFrame, at: int
    ) -> None:
        """Atomically replace `partitions` with the `retained` rows and emit resets to streams.

        `resets` holds the rows that reset artists in a stream, as of position `at`. Replaced
        partitions are deleted if this run wrote them; the rest stay on disk but log readers skip
        them.
        """
        pending, _ = self._write_by_date(retained)
        resets.select(self.schema.names).write.parquet((pending / _STANDING).path)
        (pending / _REPLACES).write_text(json.dumps(sorted(partitions)))
        if self.position() != at:
            pending.remove()
            raise ConcurrentLogWriteError(
                f"{self.folder.path} has another writer; try again"
            )
        self._publish(pending, _Entry(at + 1, _CORRECTION, new_batch_name()).name)
        for entry, date_dir in self._superseded():
            if owned_folder := self._own(entry.name):
                owned_folder.remove_entry(date_dir)

    def superseded_paths(self) -> list[str]:
        """Return the paths of replaced partitions that are still on disk.

        Once these are deleted, a plain Parquet reader sees only the current rows.
        """
        return [
            self._path(f"{entry.name}/{date_dir}")
            for entry, date_dir in self._superseded()
        ]

    def _write_by_date(self, rows: DataFrame) -> tuple[ManagedFolder, int]:
        self.create()
        not_null = ("run_id", "run_ts")
        return self._write_hidden(
            rows, self.schema, not_null, run_date=utc_date("run_ts")
        )

    def _entries(self) -> list[_Entry]:
        self.check_schema()
        return [_Entry.parse(name) for name in self.folder.names()]

    def _parts(self, entries: Sequence[_Entry]) -> Iterator[tuple[str, _Entry, str]]:
        for entry in entries:
            for date_dir in (self.folder / entry.name).names():
                yield f"{entry.position:010d}/{date_dir}", entry, date_dir

    def _replaced(self, entries: Sequence[_Entry]) -> set[str]:
        manifests = (
            self.folder / e.name / _REPLACES for e in entries if e.kind == _CORRECTION
        )
        return {
            path for manifest in manifests for path in json.loads(manifest.read_text())
        }

    def _superseded(self) -> list[tuple[_Entry, str]]:
        entries = self._entries()
        replaced = self._replaced(entries)
        positions = {int(path.partition("/")[0]) for path in replaced}
        partitions = self._parts(
            [entry for entry in entries if entry.position in positions]
        )
        return [
            (entry, date_dir)
            for path, entry, date_dir in partitions
            if path in replaced
        ]

    def _placed(self, as_of: int | None = None) -> DataFrame:
        """Read rows with `entry` and `run_date`, caching the file listing per log state."""
        entries = [e for e in self._entries() if as_of is None or e.position <= as_of]
        if not entries:
            return empty_table(self.spark, _PARTITIONED_LOG_SCHEMA)
        if not self._listed or self._listed[0] != entries:
            reader = self.spark.read.schema(_PARTITIONED_LOG_SCHEMA).option(
                "basePath", self.folder.path
            )
            rows = reader.parquet(*(self._path(entry.name) for entry in entries))
            self._listed = entries, rows.filter(
                _is_current_sql(self._replaced(entries))
            )
        return self._listed[1]


def _last_correction_position(entries: Sequence[_Entry]) -> int:
    return max(
        (entry.position for entry in entries if entry.kind == _CORRECTION), default=0
    )


def _is_current_sql(replaced: Collection[str]) -> str:
    literals = ", ".join(map(quoted, sorted(replaced)))
    return f"{_PART_SQL} NOT IN ({literals})" if replaced else "true"
