"""Streaming reports over the log: daily activity and change events.

A retraction stops these streams. When restarted on the stored log, they rebuild their tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    current_timestamp,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tagflow.functions.times import utc_date
from tagflow.operators.changes import is_significant_change
from tagflow.operators.cleaning import artist_key, is_valid_observation
from tagflow.operators.history import CHANGE_EVENTS, enriched_observations
from tagflow.plans.warehouse import ANALYTICS, Warehouse
from tagflow.schemas import DATE, LONG, STRING, columns
from tagflow.sources.stored import AppendLog, KeyedTable
from tagflow.streaming.sinks import (
    DEFAULT_TRIGGER_INTERVAL,
    parse_batch_number,
    merge_updates,
    for_each_batch_until_retraction,
)
from tagflow.streaming.timelines import TIMELINE_ENTRIES, update_timelines

DAILY_ACTIVITY = columns(
    run_day=DATE,
    source=STRING,
    row_count=LONG,
    invalid_rows=LONG,
    artists=LONG,
    runs=LONG,
)
_GROUP_KEYS = ["run_day", "source"]


def activity_table(warehouse: Warehouse) -> KeyedTable:
    """Return the activity summary table, keyed by day and source."""
    path = f"{warehouse.location}/{ANALYTICS}/daily_activity"
    return KeyedTable(warehouse.spark, path, DAILY_ACTIVITY, _GROUP_KEYS)


def events_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of significant audience changes and tag changes."""
    path = f"{warehouse.location}/{ANALYTICS}/change_events"
    return KeyedTable(warehouse.spark, path, CHANGE_EVENTS, ["artist_key", "run_ts"])


def stream_daily_activity(
    log: DataFrame, warehouse: Warehouse, lag: str | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Count rows, invalid rows, distinct artists and distinct runs per UTC day and source.

    Streaming does not support distinct counts, and deduplicating would skew all rows of a large
    run onto one task. Instead, an aggregation tracks the first and last arrival of each artist and
    run per day. If both are in the current batch, it is new and is added to the stored counts.
    """
    summary_table = activity_table(warehouse)

    def process_batch(updated_df: DataFrame, batch_name: str) -> None:
        total_cols = ("row_count", "invalid_rows")
        distinct_cols = ("artists", "runs")
        counter = col("counter")
        is_first_batch = parse_batch_number(batch_name) == 0
        counts_df = updated_df.groupBy(*_GROUP_KEYS).agg(
            *(
                F.max(when(counter == "rows", col(name))).alias(name)
                for name in total_cols
            ),
            *(
                count_if((counter == name) & col("is_new")).alias(name)
                for name in distinct_cols
            ),
        )
        if not is_first_batch:
            stored_df = summary_table.read().select(
                *_GROUP_KEYS, struct(*distinct_cols).alias("stored")
            )
            sums = {
                name: col(name) + coalesce(f"stored.{name}", lit(0))
                for name in distinct_cols
            }
            counts_df = counts_df.join(stored_df, _GROUP_KEYS, "left").withColumns(sums)
        merge_updates(counts_df, summary_table, batch_name, afresh=is_first_batch)

    return for_each_batch_until_retraction(
        log, _aggregate_daily_activity, process_batch, warehouse, "activity_stream", lag
    )


def _aggregate_daily_activity(log: DataFrame) -> DataFrame:
    is_valid = is_valid_observation()
    members_by_counter = create_map(
        lit("rows"),
        lit(""),
        lit("artists"),
        when(is_valid, artist_key()),
        lit("runs"),
        "run_id",
    )
    return (
        log.select(
            utc_date("run_ts").alias("run_day"),
            coalesce("source", lit("unknown")).alias("source"),
            is_valid.alias("valid"),
            current_timestamp().alias("arrived"),
            explode(members_by_counter).alias("counter", "member"),
        )
        .filter(isnotnull("member"))
        .groupBy(*_GROUP_KEYS, "counter", "member")
        .agg(
            count("*").alias("row_count"),
            count_if(~col("valid")).alias("invalid_rows"),
            (F.min("arrived") == F.max("arrived")).alias("is_new"),
        )
    )


def stream_change_events(
    log: DataFrame, warehouse: Warehouse, lag: str | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Maintain the change events table, updating or deleting events on late-arriving observations.

    Timelines are persisted in a table. A new or superseded entry can affect only its own event
    and that of the next entry, so only those are written.
    """
    target_table = events_table(warehouse)
    is_event = isnotnull("previous_ts") & is_significant_change()

    def process_batch(observations_df: DataFrame, batch_name: str) -> None:
        path = warehouse.state_path(f"timelines/{batch_name.rpartition('-')[0]}")
        transitions_df = update_timelines(
            observations_df,
            AppendLog(warehouse.spark, path, TIMELINE_ENTRIES),
            batch_name,
        )
        updates_df = transitions_df.filter(is_event | col("was_known"))
        merge_updates(
            updates_df,
            target_table,
            batch_name,
            deleted=~is_event,
            afresh=parse_batch_number(batch_name) == 0,
        )

    return for_each_batch_until_retraction(
        log, enriched_observations, process_batch, warehouse, "timeline_stream", lag
    )
