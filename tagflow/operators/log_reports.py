"""Audit reports on the log and the run ledger: row reconciliation and per-run yield."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    unhex,
    when,
)

from tagflow.config import SNOWBALL
from tagflow.functions.json_text import is_valid_json, variant_to_long, parse_valid_json
from tagflow.functions.tags import parse_tags
from tagflow.functions.text import bio_hash, has_text
from tagflow.functions.times import HOUR, period_index, utc_month
from tagflow.operators.cleaning import (
    artist_key,
    build_clean_without_text,
    with_derived_columns,
    is_valid_observation,
    get_latest_per_artist,
    precedence_key,
    is_tagged_or_seed,
    filter_valid_observations,
)
from tagflow.operators.gates import SUCCESS
from tagflow.operators.skew import prefilter, running_total, salted_join
from tagflow.sources.scratch import materialize, write_scratch

# A crawl stops discovery this many seconds before its time limit.
STOP_MARGIN_S = 60

# The ledger config keys that identify a run profile.
_PROFILE_KEYS = {
    "time_limit_s": "RUN_TIME_LIMIT_S",
    "max_new_artists": "MAX_NEW_ARTISTS",
    "max_tags": "MAX_TAGS",
}


def ledger_reconciliation(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile each run's log row count with the ledger and report the result as `verdict`."""
    # Compare biographies by hash to reduce shuffle size.
    hashed_log = log.withColumn("bio_summary", unhex(bio_hash("bio_summary")))
    log_counts = (
        hashed_log.groupBy(*hashed_log.columns)
        .count()
        .groupBy("run_id")
        .agg(F.sum("count").alias("log_rows"), count("*").alias("distinct_rows"))
    )
    ledger_counts = ledger.select(
        "run_id", "rows_written", lit(True).alias("in_ledger")
    )
    verdict = (
        when(isnull("in_ledger"), "no_ledger_row")
        .when(isnull("rows_written"), "unknown")
        .when(col("log_rows") == col("rows_written"), "ok")
        .when(col("log_rows") < col("rows_written"), "rows_missing")
        .otherwise("rows_surplus")
    )
    return (
        log_counts.join(ledger_counts, "run_id", "full")
        .fillna(0, ["log_rows", "distinct_rows"])
        .select(
            "run_id",
            "log_rows",
            "distinct_rows",
            "rows_written",
            verdict.alias("verdict"),
        )
    )


def run_profile_throughput(ledger: DataFrame) -> DataFrame:
    """Aggregate run successes, volume and throughput by configured limits (-1 if unrecorded)."""
    config = parse_valid_json(
        when(is_valid_json(col("config")), col("config")),
        ", ".join(f"{key} variant" for key in _PROFILE_KEYS.values()),
    )
    limits = {
        name: coalesce(variant_to_long(col("config")[key]), lit(-1))
        for name, key in _PROFILE_KEYS.items()
    }
    rows = col("rows_written")
    seconds = col("elapsed_seconds")
    limit = col("time_limit_s")
    is_timed = rows.isNotNull() & (seconds > 0)
    return (
        ledger.withColumn("config", config)
        .withColumns(limits)
        .groupBy(*limits)
        .agg(
            count("*").alias("runs"),
            count_if(col("status") == SUCCESS).alias("successes"),
            coalesce(F.sum(rows), lit(0)).alias("rows_written"),
            count_if(seconds >= when(limit > 0, limit - STOP_MARGIN_S)).alias(
                "timed_out"
            ),
            (F.sum(when(is_timed, rows)) / F.sum(when(is_timed, seconds))).alias(
                "rows_per_second"
            ),
        )
    )


def cleaning_funnel(log: DataFrame) -> DataFrame:
    """Count log rows per month by outcome: kept in the clean table, or the reason for dropping."""
    month = utc_month("run_ts").alias("month_start")
    default_outcome = (
        when(~has_text("artist_name"), "blank_name")
        .when(~is_valid_observation(), "under_floor")
        .otherwise("superseded")
    )
    all_rows = log.select(month, default_outcome.alias("outcome"), lit(1).alias("rows"))

    # Valid rows default to superseded; a +1/-1 delta then reclassifies each artist's latest row.
    latest = with_derived_columns(
        get_latest_per_artist(filter_valid_observations(log), through="tags")
    )
    deltas = create_map(
        when(is_tagged_or_seed(), "kept").otherwise("untagged"),
        lit(1),
        lit("superseded"),
        lit(-1),
    )
    return (
        all_rows.unionByName(
            latest.select(month, explode(deltas).alias("outcome", "rows"))
        )
        .groupBy("month_start", "outcome")
        .agg(F.sum("rows").alias("row_count"))
        .filter(col("row_count") > 0)
    )


def catalogue_growth(log: DataFrame) -> DataFrame:
    """Count distinct artists, first-seen artists and the cumulative catalogue size per run."""
    valid = filter_valid_observations(log).select("run_id", "run_ts", artist_key())
    runs = materialize(
        valid.groupBy("run_id").agg(
            F.min("run_ts").alias("run_ts"), count("*").alias("rows")
        )
    )
    run_artists = valid.select("run_id", "artist_key").distinct()
    artist_counts = run_artists.groupBy("run_id").agg(count("*").alias("artists"))
    new_counts = (
        salted_join(
            run_artists, runs, ["run_id"], weight="rows", spread_by="artist_key"
        )
        .groupBy("artist_key")
        .agg(F.min(struct("run_ts", "run_id"))["run_id"].alias("run_id"))
        .groupBy("run_id")
        .agg(count("*").alias("new_artists"))
    )
    run_stats = (
        runs.drop("rows")
        .join(artist_counts, "run_id")
        .join(new_counts, "run_id", "left")
    )
    return running_total(
        materialize(run_stats.fillna(0, ["new_artists"])),
        [],
        ["run_ts", "run_id"],
        bucket=period_index("run_ts", HOUR),
        value=col("new_artists"),
        name="catalogue_size",
    )


def discovery_tag_yield(log: DataFrame) -> DataFrame:
    """Count artists per discovery tag, plus those it found first and their clean-table totals."""
    valid = filter_valid_observations(log)
    is_discovered = (col("source") == SNOWBALL) & isnotnull("discovery_tag")
    artist_counts = (
        valid.filter(is_discovered)
        .groupBy("discovery_tag")
        .agg(count_distinct(artist_key()).alias("artists"))
    )
    artists = valid.groupBy(artist_key()).agg(
        F.max(precedence_key("tags")).alias("winner"),
        F.min(when(is_discovered, struct("run_ts", "discovery_tag"))).alias("first"),
    )
    first_discovery_stats = (
        with_derived_columns(artists.select("first.discovery_tag", "winner.*"))
        .groupBy("discovery_tag")
        .agg(
            count("*").alias("first_found"),
            count_if(is_tagged_or_seed()).alias("still_clean"),
            F.sum(when(is_tagged_or_seed(), col("listeners"))).alias("clean_listeners"),
        )
    )
    return artist_counts.join(first_discovery_stats, "discovery_tag", "left").fillna(0)


def recover_seed_hidden_tags(log: DataFrame) -> DataFrame:
    """Return the last known tags and biography of artists whose latest row is an untagged seed."""
    seeds = write_scratch(
        build_clean_without_text(log)
        .filter(coalesce("tag_count", lit(0)) == 0)
        .select(
            artist_key(), "artist_name", "listeners", col("run_ts").alias("seed_ts")
        )
    )
    history = prefilter(
        filter_valid_observations(log),
        artist_key(),
        seeds.rows.select("artist_key"),
        seeds.count,
    )
    tagged_row = when(array_size(parse_tags(col("tags"))) > 0, precedence_key())
    recovered = history.groupBy(artist_key()).agg(F.max(tagged_row).alias("row"))
    return seeds.rows.join(recovered, "artist_key", "left").select(
        "artist_name",
        "listeners",
        "seed_ts",
        parse_tags(col("row.tags")).alias("recovered_tags"),
        col("row.bio_summary").alias("recovered_bio"),
        col("row.run_ts").alias("recovered_ts"),
    )
