"""Incremental artist timelines, stored in a table that each micro-batch appends to.

Timelines grow with the full log, so they are stored in Parquet rather than executor state. Each
batch scans them once and, unless it is very large, shuffles only the timelines of its own artists.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tagflow.functions.json_text import prevent_inlining
from tagflow.functions.tags import parse_tags
from tagflow.operators.changes import compare_observations
from tagflow.operators.cleaning import precedence_key_type
from tagflow.operators.history import build_timelines
from tagflow.operators.series import Series
from tagflow.operators.skew import prefilter
from tagflow.schemas import STRING
from tagflow.sources.stored import AppendLog

TIMELINE_ENTRIES = precedence_key_type("tags").add("artist_key", STRING)


def update_timelines(
    observations: DataFrame, timeline_log: AppendLog, batch_id: str
) -> DataFrame:
    """Append a batch's entries and compare each new or affected entry with its predecessor.

    `previous_ts` is null for an artist's first entry, and `was_known` is true if an entry already
    existed at that timestamp. Batch IDs must be increasing; replaying a batch returns the same rows.
    """
    timeline_log.append(build_timelines(observations), batch_id)
    incoming = timeline_log.read_batches([batch_id])
    history = timeline_log.read_batches(
        [name for name in timeline_log.batches() if name < batch_id]
    )
    affected_keys = incoming.select("artist_key").distinct()
    existing = prefilter(history, col("artist_key"), affected_keys, incoming.count())
    candidates = existing.withColumn("is_old", lit(True)).union(
        incoming.select("*", lit(False))
    )

    # Break ties in favour of the stored row, so that a duplicate is a no-op.
    precedence = struct(
        *(name for name in precedence_key_type("tags").names if name != "run_ts"),
        "is_old",
    )
    deduplicated = candidates.groupBy("artist_key", "run_ts").agg(
        F.max(precedence).alias("winner"), F.max("is_old").alias("was_known")
    )
    value_cols = ("listeners", "tags", "is_old")
    entries = deduplicated.select(
        "artist_key", "run_ts", "was_known", *(f"winner.{c}" for c in value_cols)
    )
    lagged = Series.drawn_from(candidates, ["artist_key"], "run_ts").with_previous(
        entries, *value_cols
    )
    affected = lagged.filter(~col("is_old") | ~col("previous.is_old")).withColumns(
        {
            "previous_ts": col("previous.run_ts"),
            "old_listeners": col("previous.listeners"),
            "new_listeners": col("listeners"),
        }
    )
    parsed = affected.withColumn(
        "old_tags", prevent_inlining(parse_tags(col("previous.tags")))
    )
    return compare_observations(
        parsed.withColumn("tags", prevent_inlining(parse_tags(col("tags"))))
    )
