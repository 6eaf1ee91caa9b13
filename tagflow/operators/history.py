"""Derive artist change history from the append-only log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    isnotnull,
    lit,
    max_by,
)

from tagflow.config import CHART_SEED
from tagflow.functions.json_text import prevent_inlining
from tagflow.functions.tags import parse_tags, tag_set
from tagflow.functions.times import shift_timestamp, utc_month
from tagflow.operators.changes import compare_observations, is_significant_change
from tagflow.operators.cleaning import (
    artist_key,
    with_derived_columns,
    get_latest_per_artist,
    precedence_key,
    is_tagged_or_seed,
    filter_valid_observations,
)
from tagflow.operators.series import Series
from tagflow.operators.skew import salted_join, top_per_group
from tagflow.schemas import DOUBLE, BOOLEAN, TIMESTAMP, LONG, STRING, columns
from tagflow.sources.scratch import materialize

CHANGE_EVENTS = columns(
    artist_key=STRING,
    run_ts=TIMESTAMP,
    previous_ts=TIMESTAMP,
    old_listeners=LONG,
    new_listeners=LONG,
    drift=DOUBLE,
    tags_changed=BOOLEAN,
)


def build_timelines(observations: DataFrame, through: str = "tags") -> DataFrame:
    """Deduplicate observations to the highest-precedence row per artist and `run_ts`."""
    return get_latest_per_artist(observations, through, _at=col("run_ts")).drop("_at")


def _build_artist_series(log: DataFrame) -> Series:
    return Series.drawn_from(log, ["artist_key"], "run_ts")


def artist_versions(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each artist's tier and tags, without gaps or overlaps."""
    timelines = with_derived_columns(
        build_timelines(filter_valid_observations(log))
    ).select(
        "artist_key", "run_ts", "popularity_tier", tag_set("tags").alias("tag_set")
    )
    numbered = _build_artist_series(log).number_stretches(
        timelines, "popularity_tier", "tag_set"
    )
    versions = numbered.groupBy(
        "artist_key", "stretch_no", "popularity_tier", "tag_set"
    ).agg(
        F.min("run_ts").alias("valid_from"),
        max_by("next_time", "run_ts").alias("valid_to"),
        F.count("*").alias("sightings"),
    )
    return versions.select(
        "artist_key",
        col("stretch_no").cast("int").alias("version_no"),
        "valid_from",
        "valid_to",
        "popularity_tier",
        "tag_set",
        "sightings",
    )


def enriched_observations(log: DataFrame) -> DataFrame:
    """Return valid observations except chart seeds, whose missing tags would look like a change."""
    return filter_valid_observations(log).filter(~col("source").eqNullSafe(CHART_SEED))


def compare_consecutive_entries(timelines: DataFrame, series: Series) -> DataFrame:
    """Compare each timeline entry with the previous one (null for an artist's first entry)."""
    value_columns = ("listeners", "tags")
    parsed = with_derived_columns(timelines).select(
        "artist_key", "run_ts", *value_columns
    )
    lagged = series.with_previous(parsed, *value_columns).withColumns(
        {
            "previous_ts": col("previous.run_ts"),
            "old_listeners": col("previous.listeners"),
            "old_tags": col("previous.tags"),
            "new_listeners": col("listeners"),
        }
    )
    return compare_observations(lagged)


def artist_change_events(log: DataFrame) -> DataFrame:
    """Apply the refresh job's change detection rule to each artist's consecutive observations."""
    comparisons = compare_consecutive_entries(
        build_timelines(enriched_observations(log)), _build_artist_series(log)
    )
    return comparisons.filter(isnotnull("previous") & is_significant_change()).select(
        CHANGE_EVENTS.names
    )


def tag_churn(log: DataFrame) -> DataFrame:
    """Count how often artists gained or lost each tag per month, skipping untagged observations."""
    tagged = (
        filter_valid_observations(log)
        .withColumn("tag_set", prevent_inlining(tag_set(parse_tags(col("tags")))))
        .filter(array_size("tag_set") > 0)
    )
    timelines = tagged.groupBy(artist_key(), "run_ts").agg(
        max_by("tag_set", precedence_key("tags")).alias("tag_set")
    )
    new_tags = col("tag_set")
    old_tags = col("previous.tag_set")
    tag_changes = create_map(
        lit(True),
        array_except(new_tags, old_tags),
        lit(False),
        array_except(old_tags, new_tags),
    )
    events = (
        _build_artist_series(log)
        .with_previous(timelines, "tag_set")
        .filter(new_tags != old_tags)
        .select("artist_key", "run_ts", explode(tag_changes).alias("is_gain", "tags"))
        .withColumn("tag", explode("tags"))
    )
    return events.groupBy(utc_month("run_ts").alias("month_start"), "tag").agg(
        count_if("is_gain").alias("gained"),
        count_if(~col("is_gain")).alias("lost"),
        count_distinct("artist_key").alias("artists"),
    )


def rising_artists(
    log: DataFrame, lookback: timedelta = timedelta(days=30), count: int = 100
) -> DataFrame:
    """Return each tier's top artists by listener growth over a period of at least `lookback`."""
    valid = filter_valid_observations(log)
    latest = valid.groupBy(artist_key()).agg(
        F.max(precedence_key("tags")).alias("winner"),
        F.min("run_ts").alias("first_ts"),
        F.count("*").alias("sightings"),
    )
    cutoff = shift_timestamp("winner.run_ts", -lookback)
    eligible = latest.filter(col("first_ts") <= cutoff).select(
        "artist_key", "sightings", cutoff.alias("cutoff"), "winner.*"
    )
    current = materialize(
        with_derived_columns(eligible)
        .filter(is_tagged_or_seed())
        .select(
            "artist_key",
            "sightings",
            "cutoff",
            "popularity_tier",
            "artist_name",
            "listeners",
        )
    )
    observations = valid.select(
        artist_key(), precedence_key("listeners").alias("earlier")
    ).distinct()
    with_baseline = (
        salted_join(
            observations,
            current,
            ["artist_key"],
            weight="sightings",
            spread_by="earlier",
        )
        .filter(col("earlier.run_ts") <= col("cutoff"))
        .groupBy("popularity_tier", "artist_name", "listeners")
        .agg(F.max("earlier").alias("earlier"))
    )
    listeners = col("listeners")
    baseline = col("earlier.listeners")
    growing = with_baseline.filter(listeners > baseline).withColumn(
        "growth", (listeners - baseline) / baseline
    )
    ranked = top_per_group(
        growing, ["popularity_tier"], [desc("growth"), "artist_name"], count
    )
    return ranked.select(
        "popularity_tier",
        "rank",
        "artist_name",
        "listeners",
        baseline.alias("earlier_listeners"),
        col("earlier.run_ts").alias("earlier_ts"),
        "growth",
    )
