"""Simulate the cost and staleness of merging the vectors at different cadences.

No merge is run and no snapshot is built. The log is deduplicated once, to the latest record per
artist and day. All metrics derive from each record's validity interval and the version previously
stored under its name. Window partitions contain at most one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    datediff,
    inline,
    isnotnull,
    isnull,
    last,
    last_day,
    lead,
    least,
    length,
    lit,
    struct,
    trunc,
    when,
)

from tagflow.functions.text import bio_hash, has_text
from tagflow.functions.times import utc_date
from tagflow.operators.cleaning import (
    with_derived_columns,
    get_latest_per_artist,
    is_tagged_or_seed,
    filter_valid_observations,
)


def replay_merges(log: DataFrame) -> DataFrame:
    """Simulate a merge at the closing midnight of each UTC period with log rows, per `cadence`.

    Each cadence starts from an empty table. `inserted`, `updated` and `embedded_chars` measure the
    merge's cost, and `stored_rows` is the row count afterwards. `stale_days` sums the number of
    missing or outdated biographies over the midnights inside the period.
    """
    daily_latest = get_latest_per_artist(
        filter_valid_observations(log), "bio_summary", day=utc_date("run_ts")
    )
    is_embeddable = is_tagged_or_seed() & has_text("bio_summary")
    versions = (
        with_derived_columns(daily_latest)
        .select(
            "artist_key",
            "artist_name",
            "day",
            when(is_embeddable, bio_hash("bio_summary")).alias("bio_hash"),
            length("bio_summary").alias("chars"),
        )
        .withColumn(
            "next_day",
            lead("day").over(Window.partitionBy("artist_key").orderBy("day")),
        )
        .filter(isnotnull("bio_hash"))
        .select("*", _explode_periods("day"))
    )

    # Only the version that is current at the end of the period is merged.
    is_merged = isnull("next_day") | (col("next_day") > col("last_day"))
    name_window = Window.partitionBy("artist_key", "artist_name", "cadence").orderBy(
        "day"
    )
    last_merged_hash = last(when(is_merged, col("bio_hash")), ignorenulls=True)
    stored_hash = last_merged_hash.over(
        name_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merges = (
        versions.withColumn("stored_hash", stored_hash)
        .filter(~col("bio_hash").eqNullSafe(col("stored_hash")))
        .groupBy("cadence", "period_start")
        .agg(
            count_if(is_merged & isnull("stored_hash")).alias("inserted"),
            count_if(is_merged & isnotnull("stored_hash")).alias("updated"),
            F.sum(when(is_merged, col("chars"))).alias("embedded_chars"),
            F.sum(datediff(least("next_day", "last_day"), "day")).alias("stale_days"),
        )
    )

    days = log.select(utc_date("run_ts").alias("day")).distinct()
    periods = days.select(_explode_periods("day")).drop("last_day").distinct()
    cumulative_window = Window.partitionBy("cadence").orderBy("period_start")
    return (
        periods.join(merges, periods.columns, "left")
        .fillna(0)
        .withColumn("stored_rows", F.sum("inserted").over(cumulative_window))
        .select(*merges.columns[:-1], "stored_rows", "stale_days")
    )


def _explode_periods(date_col: str) -> Column:
    """Explode a date into a row per `cadence`, with its period's `period_start` and `last_day`."""
    week_start = trunc(date_col, "week")
    bounds = {
        "day": (col(date_col), col(date_col)),
        "week": (week_start, date_add(week_start, 6)),
        "month": (trunc(date_col, "month"), last_day(date_col)),
    }
    periods = (
        struct(
            lit(cadence).alias("cadence"),
            start.alias("period_start"),
            end.alias("last_day"),
        )
        for cadence, (start, end) in bounds.items()
    )
    return inline(array(*periods))
