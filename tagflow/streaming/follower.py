"""Incremental maintenance of the derived tables from a log's appends and corrections.

    log -> latest records (state store) -> change feed -> clean table
                                                       -> pair totals (state store) -> pair table
                                                       -> metric totals -> measurements

The state holds data that the published tables omit: an untagged latest record must still supersede
late rows, and a pair below the threshold must keep its totals. Each batch looks up only its own
keys in the state and reads none of the published tables. An incremental refresh runs the same
stream until it has caught up.
"""

from collections.abc import Callable, Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tagflow.operators.cleaning import artist_key
from tagflow.operators.cooccurrence import (
    PAIR_KEY_COLUMNS,
    PAIR_TOTAL_COLUMNS,
    with_average,
)
from tagflow.operators.differences import SIGN_COLUMN, compute_net_changes
from tagflow.operators.pair_repair import meets_pair_threshold, pair_differences
from tagflow.plans.running_metrics import RunningMetrics
from tagflow.plans.warehouse import CLEAN, PAIRS, Warehouse
from tagflow.schemas import ARTISTS_CLEAN, LONG, STRING, columns
from tagflow.sources.folders import Folder, ManagedFolder
from tagflow.sources.journal import Journal
from tagflow.sources.run_log import RunLog
from tagflow.sources.scratch import write_scratch
from tagflow.sources.stored import AppendLog, KeyedTable, new_batch_name
from tagflow.sources.tables import empty_table
from tagflow.streaming.sinks import (
    DEFAULT_TRIGGER_INTERVAL,
    SecondaryStream,
    StaleStateError,
    parse_batch_number,
    for_each_batch,
    merge_updates,
    await_completion,
    state_on_disk,
    on_termination,
)
from tagflow.streaming.state import STATE_BUCKETS, compute_signed_changes

Clock = Callable[[], datetime]

_PAIR_DELTA_SCHEMA = columns(
    tag_a=STRING, tag_b=STRING, **dict.fromkeys(PAIR_TOTAL_COLUMNS, LONG), serial=LONG
)
_MAX_ATTEMPTS = 10_000

# Long-running queries started by this application, keyed by the URI of their liveness marker folder.
_started_queries: dict[str, StreamingQuery] = {}


class UnrecoverableStateError(RuntimeError):
    """The published tables contain rows that cannot be rebuilt from the stream's source."""


def utc_now() -> datetime:
    return datetime.now(UTC)


class LogFollower:
    """Maintains a warehouse's clean table, pair table or both, and optionally computes its metrics.

    If another job, such as a full refresh, was the last to write one of the tables, the follower
    replays the stored log from the beginning. If the source is missing published rows or is not a
    stored log, nothing is changed and `UnrecoverableStateError` is raised.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table_names: Collection[str] = (CLEAN, PAIRS),
        measure: bool = True,
        clock: Clock = utc_now,
    ):
        self.warehouse = warehouse
        self.measure = measure
        self.clock = clock
        self.tables = {name: warehouse.derived[name] for name in sorted(table_names)}

    @classmethod
    def keeping(cls, warehouse: Warehouse, table_name: str) -> "LogFollower | None":
        """Return the follower that maintains a table from the warehouse's own log, if any."""
        start_entry = _get_start_journal(warehouse, table_name).last()
        if (
            start_entry
            and start_entry["log"] == warehouse.log.folder.uri
            and _is_last_writer(start_entry, warehouse, table_name)
        ):
            return cls(warehouse, start_entry["found"], start_entry["measure"])
        return None

    def is_live(self) -> bool:
        """Return whether a long-running stream is maintaining the tables, in any application."""
        spark = self.warehouse.spark
        return any(
            (
                _started_queries[path].isActive
                if path in _started_queries
                else Folder(spark, path).exists()
            )
            for path in self._presences()
        )

    def follow(self, lag: str | None = DEFAULT_TRIGGER_INTERVAL) -> StreamingQuery:
        """Start streaming from the warehouse's own log."""
        return self.start(self.warehouse.log.stream(), lag)

    def catch_up(self) -> DataFrame:
        """Apply the warehouse log's pending appends and retractions, and return the signed changes.

        This works regardless of which job changed the log or whether an update was interrupted.
        """
        run = self._prepare(self.warehouse.log.stream(), presence=None)
        await_completion(run.start(lag=None))
        return compute_net_changes(run.feed.read_batches(run.applied))

    def start(
        self, log: DataFrame, lag: str | None = DEFAULT_TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start processing a log stream, triggering every `lag`, or until caught up if it is None."""
        if not lag:
            return self._prepare(log, presence=None).start(lag)
        liveness_marker = ManagedFolder(
            Folder(log.sparkSession, self.warehouse.state_path("live")), "stream"
        )
        query = _started_queries[liveness_marker.uri] = self._prepare(
            log, liveness_marker.uri
        ).start(lag)
        liveness_marker.remove_at_exit()
        on_termination(query, liveness_marker.remove)
        return query

    def _presences(self) -> set[str]:
        start_entries = (
            _get_start_journal(self.warehouse, table_name).last()
            for table_name in self.tables
        )
        return {entry["presence"] for entry in start_entries if entry} - {None}

    def _prepare(self, rows: DataFrame, presence: str | None) -> "_Run":
        """Resume the last state if no other job has written a table since, or begin a new one."""
        log = RunLog.behind(rows)
        previous_entry = _get_start_journal(self.warehouse, min(self.tables)).last()
        if any(
            _started_queries[path].isActive
            for path in self._presences() & _started_queries.keys()
        ):
            raise RuntimeError(
                f"a stream already maintains tables in {self.warehouse.location}"
            )
        last_batches = {name: table.last_batch() for name, table in self.tables.items()}
        start_entry = {
            "log": log and log.folder.uri,
            "measure": self.measure,
            "found": last_batches,
        }
        start_entry["buckets"] = STATE_BUCKETS
        # Without a stored log to replay, metrics cannot be enabled mid-stream.
        if (
            previous_entry
            and previous_entry.get("buckets") == STATE_BUCKETS
            and (previous_entry["log"], previous_entry["found"].keys())
            == (start_entry["log"], last_batches.keys())
            and (log or previous_entry["measure"] == self.measure)
            and all(
                _is_last_writer(previous_entry, self.warehouse, table_name)
                for table_name in self.tables
            )
        ):
            state_id = previous_entry["state"]
        else:
            self._require_accounted_for(log)
            state_id = new_batch_name()
        for name in self.tables:
            _get_start_journal(self.warehouse, name).append(
                {**start_entry, "state": state_id, "presence": presence}
            )
        return _Run(self, state_id, rows)

    def _require_accounted_for(self, log: RunLog | None) -> None:
        if all(
            not table.exists() or table.read().isEmpty()
            for table in self.tables.values()
        ):
            return
        if log:
            key_cols = ["artist_name", "run_ts"]
            logged_df = (
                log.read()
                .unionByName(self.warehouse.retracted_rows.read())
                .select(key_cols)
            )
            unmatched_df = (
                self.warehouse.clean.read()
                .select(key_cols)
                .subtract(logged_df.distinct())
            )
            if unmatched_df.isEmpty() and not logged_df.isEmpty():
                return
        raise UnrecoverableStateError(
            f"the tables in {self.warehouse.location} were built from rows that this source lacks"
        )


class _Run:
    """A single run of a follower. Everything it stores is namespaced by its `state` ID."""

    def __init__(self, follower: LogFollower, state: str, rows: DataFrame):
        warehouse, self.state = follower.warehouse, state
        self.spark = warehouse.spark
        self.home = warehouse.state_path(f"followers/{state}")
        self.tables = follower.tables
        self.clock = follower.clock
        self.output = compute_signed_changes(
            rows, "source" if CLEAN in self.tables else "tags"
        )
        self.feed = AppendLog(self.spark, f"{self.home}/changes", self.output.schema)
        self.differences = AppendLog(
            self.spark, f"{self.home}/pair_differences", _PAIR_DELTA_SCHEMA
        )
        self.totals = SecondaryStream(
            self.differences,
            _sum_pair_deltas,
            self._publish_pairs,
            f"{self.home}/pair_totals",
        )
        self.applied: list[str] = []
        self.metrics, log = None, RunLog.behind(rows)
        if follower.measure:
            self.metrics = RunningMetrics(warehouse, self.home, log)
        if follower.measure and not log:
            received_df = rows.select(
                struct(*self.metrics.log_columns).alias("received")
            )
            self.output = self.output.unionByName(received_df, allowMissingColumns=True)

    def start(self, lag: str | None) -> StreamingQuery:
        return for_each_batch(
            self.output, self._apply, f"{self.home}/winners", lag, self.totals
        )

    def _apply(self, batch_df: DataFrame, batch_name: str) -> None:
        batch_number = parse_batch_number(batch_name)
        if batch_number and not all(map(self._wrote_last, self.tables.values())):
            raise StaleStateError(
                "another job has written the tables; start again to rebuild them"
            )
        for feed in (self.feed, self.differences):
            feed.discard_before(self._name(max(batch_number - 1, 0) * _MAX_ATTEMPTS))

        if "received" not in batch_df.columns:
            self._update(batch_df, batch_number)
            return
        scratch_table = write_scratch(batch_df, received=count_if(isnull(SIGN_COLUMN)))
        received_df = scratch_table.rows.filter(isnull(SIGN_COLUMN)).select(
            "received.*"
        )
        signed_df = scratch_table.rows.filter(isnotnull(SIGN_COLUMN)).drop("received")
        self._update(
            signed_df,
            batch_number,
            received_df,
            is_empty=not scratch_table.measured["received"],
        )
        scratch_table.discard()

    def _update(
        self,
        signed_df: DataFrame,
        batch_number: int,
        received_df: DataFrame | None = None,
        is_empty: bool = False,
    ) -> None:
        for serial in self._record(signed_df, batch_number):
            batch_name = self._name(serial)
            changes_df = self.feed.read_batches([batch_name])
            if CLEAN in self.tables:
                self._update_clean(changes_df, batch_name)
            if PAIRS in self.tables:
                self._update_pairs(changes_df, serial)
            self.applied.append(batch_name)
        if self.metrics and not is_empty:
            added_df, removed_df = (
                changes_df.filter(col(SIGN_COLUMN) == sign) for sign in (1, -1)
            )
            self.metrics.record(
                self.clock(), batch_name, added_df, removed_df, received_df
            )

    def _record(self, signed_df: DataFrame, batch_number: int) -> range:
        """Write a batch's changes to the change feed and return their serial numbers.

        A replay can produce different changes than an earlier attempt if a correction has removed
        files in between, so it stores only the delta against the earlier attempts.
        """
        first_serial = serial = batch_number * _MAX_ATTEMPTS
        while self.feed.has_batch(self._name(serial)):
            serial += 1
        if serial > first_serial:
            stored_df = self.feed.read_batches(
                [self._name(attempt) for attempt in range(first_serial, serial)]
            )
            signed_df = compute_net_changes(
                signed_df.unionByName(
                    stored_df.withColumn(SIGN_COLUMN, -col(SIGN_COLUMN))
                )
            )
        is_stored = self.feed.append(signed_df, self._name(serial)) > 0
        return range(first_serial, max(serial + is_stored, first_serial + 1))

    def _update_clean(self, changes_df: DataFrame, batch_name: str) -> None:
        clean_table = self.tables[CLEAN]
        is_new = col(SIGN_COLUMN) > 0
        if self._wrote_last(clean_table):
            final_change = max_by(
                struct(SIGN_COLUMN, *ARTISTS_CLEAN.names), SIGN_COLUMN
            ).alias("row")
            clean_table.merge(
                changes_df.groupBy(artist_key()).agg(final_change).select("row.*"),
                batch_name,
                ~is_new,
            )
        else:
            clean_table.replace(changes_df.filter(is_new), batch_name)

    def _update_pairs(self, changes_df: DataFrame, serial: int) -> None:
        """Aggregate changes into per-pair deltas, which the secondary stream adds to the totals."""
        pair_table = self.tables[PAIRS]
        batch_name = self._name(serial)
        deltas_df = pair_differences(changes_df).withColumn(
            "serial", lit(serial).cast(LONG)
        )
        self.differences.append(deltas_df, batch_name)
        if self.differences.has_batch(batch_name):
            with state_on_disk(self.spark):
                self.totals.drain()
        if not self._wrote_last(pair_table):
            pair_table.replace(empty_table(self.spark, pair_table.schema), batch_name)

    def _publish_pairs(self, updated_df: DataFrame, batch_name: str) -> None:
        pair_table = self.tables[PAIRS]
        current_count = col("artist_count")
        affected_df = updated_df.filter(
            meets_pair_threshold(current_count)
            | meets_pair_threshold(current_count - col("gained"))
        )
        overwrite = not self._wrote_last(pair_table)
        output_batch_name = f"{self.state}-{parse_batch_number(batch_name)}"
        merge_updates(
            with_average(affected_df),
            pair_table,
            output_batch_name,
            ~meets_pair_threshold(current_count),
            overwrite,
        )

    def _name(self, serial: int) -> str:
        return f"{self.state}-{serial:014d}"

    def _wrote_last(self, table: KeyedTable) -> bool:
        return table.last_batch().startswith(self.state)


def list_orphaned_state_folders(warehouse: Warehouse) -> list[str]:
    """Return the state folders of superseded followers."""
    start_entries = (
        _get_start_journal(warehouse, table_name).last()
        for table_name in warehouse.derived
    )
    current_state_ids = {entry["state"] for entry in start_entries if entry}
    folder = Folder(warehouse.spark, warehouse.state_path("followers"))
    return [
        (folder / name).path for name in folder.names() if name not in current_state_ids
    ]


def _get_start_journal(warehouse: Warehouse, table_name: str) -> Journal:
    """Return a table's journal of follower starts. `found` holds the last batches at each start."""
    return Journal(
        Folder(warehouse.spark, warehouse.state_path(f"starts/{table_name}"))
    )


def _is_last_writer(start_entry: dict, warehouse: Warehouse, table_name: str) -> bool:
    """Whether no other job has written the table since that start."""
    last_batch = warehouse.derived[table_name].last_batch()
    return (
        last_batch.startswith(start_entry["state"])
        or last_batch == start_entry["found"][table_name]
    )


def _sum_pair_deltas(differences: DataFrame) -> DataFrame:
    """Return each pair's running totals, with its latest artist count delta as `gained`."""
    return differences.groupBy(*PAIR_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in PAIR_TOTAL_COLUMNS),
        max_by("artist_count", "serial").alias("gained"),
    )
