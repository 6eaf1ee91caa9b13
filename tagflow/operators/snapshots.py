"""Month-end snapshots of the clean table, and trends across those snapshots.

The log is deduplicated once to the latest record per artist and month. Each record is effective
until the artist's next one, so no snapshot rescans the log. Window partitions and collected arrays
hold at most one entry per calendar month.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    lag,
    lead,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tagflow.config import MIN_PAIR_ARTISTS
from tagflow.functions.tags import empty_tags, tag_set
from tagflow.functions.times import utc_month
from tagflow.operators.cleaning import (
    with_derived_columns,
    get_latest_per_artist,
    is_tagged_or_seed,
    filter_valid_observations,
)
from tagflow.operators.cooccurrence import generate_pairs

ABSENT = "absent"


def monthly_clean_snapshots(log: DataFrame) -> DataFrame:
    """Return one row per artist in the clean table at the end of each month that has log rows."""
    present = (
        _monthly_latest_records(log)
        .filter("present")
        .withColumn("months", _snapshot_months(log))
    )
    return present.select(
        explode(_effective_months()).alias("month_start"),
        "artist_key",
        "artist_name",
        "listeners",
        "popularity_tier",
        "tags",
        "run_ts",
    )


def tier_transitions(log: DataFrame) -> DataFrame:
    """Count artists per tier transition between consecutive snapshots, including no change."""
    tier = when(col("present"), col("popularity_tier")).otherwise(ABSENT)
    intervals = (
        _monthly_latest_records(log)
        .withColumns(
            {
                "to_tier": tier,
                "entered_from": lag(tier, 1, ABSENT).over(_artist_month_window()),
            }
        )
        .groupBy("since", "until", "entered_from", "to_tier")
        .count()
        .withColumn("months", _snapshot_months(log))
        .withColumn("month_start", explode(_effective_months()))
    )
    is_first_month = col("month_start") == col("since")
    from_tier = when(is_first_month, col("entered_from")).otherwise(col("to_tier"))
    return (
        intervals.withColumn("from_tier", from_tier)
        .filter((col("from_tier") != ABSENT) | (col("to_tier") != ABSENT))
        .groupBy("month_start", "from_tier", "to_tier")
        .agg(F.sum("count").alias("artists"))
    )


def tag_pair_trend(log: DataFrame, min_artists: int = MIN_PAIR_ARTISTS) -> DataFrame:
    """Count artists per tag pair and snapshot, for pairs that ever reach `min_artists`.

    Pairs are generated only when a tag set changes: +1 for each pair in the new set and -1 for each
    pair in the previous set. The counts are running sums of these deltas.
    """
    changed = (
        _monthly_latest_records(log)
        .withColumn("now", tag_set("tags"))
        .withColumn(
            "before", coalesce(lag("now").over(_artist_month_window()), empty_tags())
        )
        .filter(col("now") != col("before"))
    )
    tags_by_sign = create_map(lit(1), "now", lit(-1), "before")
    signed_tags = changed.select("since", explode(tags_by_sign).alias("sign", "tags"))
    pairs = (
        generate_pairs(signed_tags, col("tags"), {"change": col("sign")}, by=["since"])
        .groupBy("a", "b", "since")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "level", F.sum("change").over(Window.partitionBy("a", "b").orderBy("since"))
        )
        .withColumn("peak", F.max("level").over(Window.partitionBy("a", "b")))
        .filter(col("peak") >= min_artists)
        .groupBy("a", "b")
        .agg(collect_list(struct("since", "change")).alias("changes"))
        .withColumn("months", _snapshot_months(log))
        .select("a", "b", "changes", posexplode("months").alias("place", "month_start"))
    )
    delta = coalesce(try_element_at(map_from_entries("changes"), "month_start"), lit(0))
    cumulative_window = Window.partitionBy("a", "b").orderBy("month_start")
    return pairs.select(
        col("a").alias("tag_a"),
        col("b").alias("tag_b"),
        "month_start",
        F.sum(delta).over(cumulative_window).alias("artist_count"),
        when(col("place") > 0, delta).alias("delta"),
    )


def _artist_month_window() -> WindowSpec:
    return Window.partitionBy("artist_key").orderBy("since")


def _monthly_latest_records(log: DataFrame) -> DataFrame:
    """Return each artist's latest record per month, effective in [`since`, `until`) or open-ended."""
    latest = get_latest_per_artist(
        filter_valid_observations(log), "tags", since=utc_month("run_ts")
    )
    intervals = latest.withColumn("until", lead("since").over(_artist_month_window()))
    return with_derived_columns(intervals).withColumn("present", is_tagged_or_seed())


def _snapshot_months(log: DataFrame) -> Column:
    """Return a sorted array of the months that have log rows, as a scalar subquery."""
    months = log.select(utc_month("run_ts").alias("month")).distinct()
    return months.agg(sort_array(collect_list("month"))).scalar()


def _effective_months() -> Column:
    start = array_position("months", col("since"))
    end = coalesce(array_position("months", col("until")), array_size("months") + 1)
    return F.slice("months", start.cast("int"), (end - start).cast("int"))
