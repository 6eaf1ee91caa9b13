"""Streams that keep a warehouse's derived tables up to date as the log changes.

An artist's latest record depends on event time, never on arrival order, so there are no watermarks
and late rows are never dropped. When reading a stored log, each stream also applies its retractions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tagflow.operators.cleaning import (
    with_derived_columns,
    get_latest_per_artist,
    is_tagged_or_seed,
    filter_valid_observations,
)
from tagflow.operators.differences import SIGN_COLUMN
from tagflow.operators.vectors.embedding import Encoder, hashed_words
from tagflow.plans.embeddings import merge_changed_artists, require_encoder
from tagflow.plans.warehouse import CLEAN, PAIRS, Warehouse
from tagflow.sources.run_log import RunLog
from tagflow.streaming.follower import Clock, LogFollower, utc_now
from tagflow.streaming.hashes import BioHashLookup
from tagflow.streaming.sinks import (
    DEFAULT_TRIGGER_INTERVAL,
    for_each_batch,
    merge_updates,
    for_each_batch_until_retraction,
)
from tagflow.streaming.state import STATE_BUCKETS, compute_signed_changes


def _aggregate_latest_records(log: DataFrame) -> DataFrame:
    """Return the latest record per artist. Without retractions, no Python UDF is needed."""
    return with_derived_columns(get_latest_per_artist(filter_valid_observations(log)))


def stream_artists_clean(
    log: DataFrame, warehouse: Warehouse, lag: str | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Maintain the clean table. Each batch reads and writes only the affected artists."""
    if RunLog.behind(log):
        return LogFollower(warehouse, [CLEAN], measure=False).start(log, lag)

    def process_batch(latest_df: DataFrame, batch_name: str) -> None:
        merge_updates(
            latest_df, warehouse.clean, batch_name, deleted=~is_tagged_or_seed()
        )

    return for_each_batch_until_retraction(
        log, _aggregate_latest_records, process_batch, warehouse, "clean_stream", lag
    )


def stream_tag_co_occurrence(
    log: DataFrame, warehouse: Warehouse, lag: str | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Maintain the pair table, subtracting the old contributions of retagged or removed artists."""
    return LogFollower(warehouse, [PAIRS], measure=False).start(log, lag)


def stream_metrics(
    log: DataFrame,
    warehouse: Warehouse,
    lag: str | None = DEFAULT_TRIGGER_INTERVAL,
    clock: Clock = utc_now,
) -> StreamingQuery:
    """Compute the attached metrics over all data received so far, after each change to the log.

    This stream also maintains the clean table, so run it instead of
    `stream_artists_clean`.
    """
    return LogFollower(warehouse, [CLEAN], clock=clock).start(log, lag)


def stream_derived_tables(
    log: DataFrame,
    warehouse: Warehouse,
    lag: str | None = DEFAULT_TRIGGER_INTERVAL,
    clock: Clock = utc_now,
) -> StreamingQuery:
    """Maintain both derived tables and compute the attached metrics after each change."""
    return LogFollower(warehouse, clock=clock).start(log, lag)


def stream_catalogue(
    sightings: DataFrame,
    warehouse: Warehouse,
    lag: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append incoming rows to the warehouse's log and incrementally refresh both derived tables.

    It shares state with incremental batch jobs, so it can alternate with them and full refreshes.
    """
    if RunLog.behind(sightings):
        raise ValueError("these rows are in a log already; use stream_derived_tables")

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        warehouse.log.append(batch_df, batch_name)
        LogFollower(warehouse).catch_up()

    return for_each_batch(
        sightings, process_batch, warehouse.state_path("catalogue_stream"), lag
    )


def stream_embedding_merge(
    log: DataFrame,
    warehouse: Warehouse,
    lag: str | None = DEFAULT_TRIGGER_INTERVAL,
    encoder: Encoder = hashed_words,
    clock: Clock = utc_now,
) -> StreamingQuery:
    """Maintain the vector table, embedding only the biographies that changed in each batch.

    Stored hashes are looked up in the state store to avoid a table scan. The encoder is validated
    before every batch, so a migration terminates any stream that still uses the old encoder.
    """
    require_encoder(warehouse.embeddings, encoder)
    hash_lookup = BioHashLookup(
        warehouse.embeddings, warehouse.state_path("stored_hashes")
    )
    secondary_stream = hash_lookup.stream

    def process_batch(clean_df: DataFrame, batch_name: str) -> None:
        merge_changed_artists(
            warehouse.embeddings, clean_df, clock(), encoder, hash_lookup.look_up
        )

    def get_clean_records(df: DataFrame) -> DataFrame:
        return _aggregate_latest_records(df).filter(is_tagged_or_seed())

    if not RunLog.behind(log):
        return for_each_batch_until_retraction(
            log,
            get_clean_records,
            process_batch,
            warehouse,
            "embedding_stream",
            lag,
            secondary_stream,
        )
    added_df = compute_signed_changes(log).filter(col(SIGN_COLUMN) > 0)
    checkpoint_path = warehouse.state_path(f"embedding_follower_{STATE_BUCKETS}")
    return for_each_batch(
        added_df, process_batch, checkpoint_path, lag, secondary_stream
    )
