"""Streaming sinks that write each batch to stored tables exactly once, even across restarts."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from threading import Thread

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tagflow.plans.warehouse import Warehouse
from tagflow.session import RECOMMENDED_SETTINGS
from tagflow.sources.folders import Folder
from tagflow.sources.journal import Journal
from tagflow.sources.run_log import POSITION, RESETS, RunLog
from tagflow.sources.stored import AppendLog, KeyedTable

DEFAULT_TRIGGER_INTERVAL = "1 hour"

_FEED_POLL_INTERVAL = "200 milliseconds"
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    **{
        name: value
        for name, value in RECOMMENDED_SETTINGS.items()
        if _STATE_STORE_CONF_PREFIX in name
    },
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.allowFAllocate": "false",
}

BatchHandler = Callable[[DataFrame, str], object]


class StaleStateError(RuntimeError):
    """A stream's state no longer matches the log or the tables, so the stream must stop."""


class SecondaryStream:
    """A second stateful stage that reads a parent stream's batches from a persisted feed.

    It starts lazily on the first batch that needs it and runs as long as the parent. Executors
    therefore load its state once, and later batches access only their own keys.
    """

    def __init__(
        self,
        feed: AppendLog,
        aggregate: Callable[[DataFrame], DataFrame],
        batch_handler: BatchHandler,
        checkpoint_path: str,
    ):
        self._feed, self._aggregate = feed, aggregate
        self._apply = batch_handler
        self._checkpoint = checkpoint_path
        self._query: StreamingQuery | None = None

    def drain(self) -> None:
        """Block until all data in the feed has been processed."""
        if not self._query:
            updates_df = self._aggregate(self._feed.stream())
            self._query = for_each_batch(
                updates_df, self._apply, self._checkpoint, _FEED_POLL_INTERVAL
            )
        else:
            # Wait twice: this call can return after a poll that began before the latest append.
            self._query.processAllAvailable()
        self._query.processAllAvailable()
        if not self._query.isActive:
            raise StaleStateError(
                f"the stream of {self._feed.folder.path} was stopped; start again"
            )

    def stop(self) -> None:
        if self._query:
            self._query.stop()


def for_each_batch(
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    checkpoint_path: str,
    trigger_interval: str | None,
    secondary_stream: SecondaryStream | None = None,
) -> StreamingQuery:
    """Start a query that calls `batch_handler` with each batch and a name stable across replays.

    A batch starts every `trigger_interval`. If it is None, the query processes the available data
    and stops. The `secondary_stream` fed by the handler stops with this query, and before any
    error is reported.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        try:
            batch_handler(batch_df, f"{query_id}-{batch_number:08d}")
        except Exception:
            if secondary_stream:
                secondary_stream.stop()
            raise

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    query = writer.trigger(**trigger).foreachBatch(process_batch).start()
    if secondary_stream:
        on_termination(query, secondary_stream.stop)
    return query


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for new streams, unless the session already sets a provider.

    Spark's default provider keeps two versions of every key on the executor heap. A stream with
    an existing checkpoint keeps its original provider.
    """
    has_provider = (
        spark.conf.get(f"{_STATE_STORE_CONF_PREFIX}.providerClass", None) is not None
    )
    added_keys = (
        []
        if has_provider
        else [key for key in _ROCKSDB_SETTINGS if spark.conf.get(key, None) is None]
    )
    for key in added_keys:
        spark.conf.set(key, _ROCKSDB_SETTINGS[key])
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def on_termination(query: StreamingQuery, cleanup: Callable[[], None]) -> None:
    """Call `cleanup` when the query terminates. Query errors are left to the code that started it."""

    def wait_and_clean_up() -> None:
        with suppress(Py4JError, ConnectionError):
            with suppress(PySparkException):
                query.awaitTermination()
            cleanup()

    Thread(target=wait_and_clean_up, daemon=True).start()


def parse_batch_number(batch_name: str) -> int:
    """Return the zero-based batch number from a batch name."""
    return int(batch_name.rpartition("-")[2])


def await_completion(query: StreamingQuery) -> None:
    """Wait for an `availableNow` query to finish, stopping it if the caller is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch_until_retraction(
    log: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    batch_handler: BatchHandler,
    warehouse: Warehouse,
    checkpoint_name: str,
    trigger_interval: str | None,
    secondary_stream: SecondaryStream | None = None,
) -> StreamingQuery:
    """Run `for_each_batch` on an aggregation of log rows that does not support retractions.

    The first batch after a retraction raises `StaleStateError`. On restart, a stream over a stored
    log rebuilds its state from the first entry. Any other source may still contain the retracted
    rows, so its stream keeps failing.
    """
    if stored_log := RunLog.behind(log):
        expected_correction = log.schema[POSITION].metadata["last_correction"]
        log = log.filter(~col(RESETS))
        checkpoint_name = f"{checkpoint_name}_after_{expected_correction}"
    else:
        stored_log = warehouse.log
        start_journal = Journal(
            Folder(warehouse.spark, warehouse.state_path(f"starts/{checkpoint_name}"))
        )
        if not start_journal.last():
            start_journal.append({"last_correction": stored_log.last_correction()})
        expected_correction = start_journal.last()["last_correction"]

    def check_and_process_batch(batch_df: DataFrame, batch_name: str) -> None:
        if stored_log.last_correction() != expected_correction:
            raise StaleStateError(
                f"runs were retracted from {stored_log.folder.path} under this stream"
            )
        batch_handler(batch_df, batch_name)

    return for_each_batch(
        aggregate(log),
        check_and_process_batch,
        warehouse.state_path(checkpoint_name),
        trigger_interval,
        secondary_stream,
    )


def merge_updates(
    updates_df: DataFrame,
    table: KeyedTable,
    batch_name: str,
    deleted: Column | None = None,
    afresh: bool = False,
) -> None:
    """Merge a stateful stream's updates into a table, or overwrite the table if `afresh` is set."""
    if table.has_batch(batch_name):
        # The stream commits its state only if the replayed batch is read again.
        updates_df.write.format("noop").mode("append").save()
        table.after_write()
    elif afresh:
        table.replace(
            updates_df if deleted is None else updates_df.filter(~deleted), batch_name
        )
    else:
        table.merge(updates_df, batch_name, deleted)
