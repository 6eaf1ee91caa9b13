"""Streams over landing data that is not in the log yet: responses and staged rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tagflow.plans.warehouse import RAW, Warehouse
from tagflow.schemas import ARTISTS_RAW, LONG, STAGED_ARTISTS, TAG_LIST, STRING, columns
from tagflow.sources.responses import (
    filter_artist_lookups,
    has_valid_payload,
    flatten_artist_bodies,
    get_terminal_responses,
)
from tagflow.sources.staging import conform_rows, reject_reason
from tagflow.sources.stored import AppendLog, KeyedTable
from tagflow.streaming.sinks import (
    DEFAULT_TRIGGER_INTERVAL,
    for_each_batch,
    merge_updates,
)

ARTIST_DOCUMENTS = columns(
    run_id=STRING,
    phase=STRING,
    requested=STRING,
    artist_name=STRING,
    mbid=STRING,
    listeners=LONG,
    playcount=LONG,
    tags=TAG_LIST,
    bio_summary=STRING,
)
ACCEPTED_ROWS = StructType([STAGED_ARTISTS["staged_id"], *ARTISTS_RAW])
REJECTED_ROWS = StructType([*STAGED_ARTISTS, *columns(reject_reason=STRING)])


def documents_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of parsed artist documents."""
    path = f"{warehouse.location}/{RAW}/artist_documents"
    return KeyedTable(
        warehouse.spark, path, ARTIST_DOCUMENTS, ["run_id", "phase", "requested"]
    )


def accepted_log(warehouse: Warehouse) -> AppendLog:
    """Return the log of typed staged rows that passed validation, with their `staged_id`."""
    return AppendLog(
        warehouse.spark, f"{warehouse.location}/{RAW}/staged_log", ACCEPTED_ROWS
    )


def rejects_log(warehouse: Warehouse) -> AppendLog:
    """Return the log of unmodified staged rows that failed validation, with the reject reason."""
    return AppendLog(
        warehouse.spark, f"{warehouse.location}/{RAW}/staged_rejects", REJECTED_ROWS
    )


def stream_artist_documents(
    responses: DataFrame,
    warehouse: Warehouse,
    lag: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Parse and upsert artist documents as responses arrive.

    An earlier attempt that arrives late replaces the stored document, or deletes it if that
    attempt is an error.
    """
    target_table = documents_table(warehouse)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        documents_df = flatten_artist_bodies(
            batch_df, has_valid_payload().alias("usable")
        )
        merge_updates(documents_df, target_table, batch_name, deleted=~col("usable"))

    terminal_df = get_terminal_responses(filter_artist_lookups(responses))
    return for_each_batch(
        terminal_df, process_batch, warehouse.state_path("document_stream"), lag
    )


def stream_append_observations(
    staged: DataFrame, warehouse: Warehouse, lag: str | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Validate staged rows as they arrive, and store each exactly once as accepted or rejected."""
    accepted = accepted_log(warehouse)
    rejects = rejects_log(warehouse)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        accepted.append(
            conform_rows(batch_df).filter(isnull("reject_reason")), batch_name
        )
        validated_df = batch_df.withColumn("reject_reason", reject_reason())
        rejects.append(validated_df.filter(isnotnull("reject_reason")), batch_name)

    return for_each_batch(
        staged, process_batch, warehouse.state_path("staging_stream"), lag
    )
