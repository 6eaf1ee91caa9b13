"""Change detection for known artists: build a baseline, sample artists to refresh, and compare."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    isnotnull,
    lit,
    lower,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tagflow.config import DEFAULT_CRAWL, MAX_LISTENER_DRIFT, REFRESH
from tagflow.functions.measures import listener_drift
from tagflow.functions.tags import empty_tags, parse_tags, tags_changed
from tagflow.operators.cleaning import precedence_key
from tagflow.operators.skew import prefilter, running_total
from tagflow.sources.responses import REFRESH_PHASE, decode_artist_info
from tagflow.sources.scratch import write_scratch


def name_key(column: str = "artist_name") -> Column:
    """Return the key that identifies an artist during ingestion: the lowercased, untrimmed name."""
    return lower(column).alias("name_key")


def get_latest_baseline(log: DataFrame) -> DataFrame:
    """Return the last known `listeners` and `tags` per `name_key`.

    Each value comes from the highest-precedence row where it is not null. If several spellings
    share a key, only rows with the lexicographically greatest spelling are used.
    """

    def latest_non_null(column: str) -> Column:
        sort_key = struct(
            "artist_name", isnotnull(column), precedence_key(column).alias("row")
        )
        return F.max(sort_key)["row"][column].alias(column)

    latest = (
        log.filter(isnotnull("artist_name"))
        .groupBy(name_key())
        .agg(
            F.max("artist_name").alias("artist_name"),
            latest_non_null("listeners"),
            latest_non_null("tags"),
        )
    )
    return latest.select(
        "name_key",
        "artist_name",
        coalesce("listeners", lit(0)).alias("listeners"),
        coalesce(parse_tags(col("tags")), empty_tags()).alias("tags"),
    )


def sample_artists_to_refresh(
    crawls: DataFrame,
    baseline: DataFrame,
    size: int = DEFAULT_CRAWL.refresh_sample_size,
) -> DataFrame:
    """Sample known artists uniformly without replacement for each crawl, seeded by its run ID.

    The baseline is numbered once and each crawl samples row numbers (Floyd's algorithm), so the
    baseline is not reprocessed for every crawl.
    """
    artists = write_scratch(baseline.select("name_key", "artist_name"))
    numbered = running_total(
        artists.rows,
        [],
        ["name_key"],
        bucket=pmod(xxhash64("name_key"), lit(1024 + artists.count // 1_000_000)),
        value=lit(1),
        name="number",
    )

    def sample_next(acc: Column, upper_bound: Column) -> Column:
        candidate = pmod(xxhash64("run_id", upper_bound), upper_bound) + 1
        return array_append(
            acc, when(array_contains(acc, candidate), upper_bound).otherwise(candidate)
        )

    sample_size = min(size, artists.count)
    upper_bounds = F.slice(
        sequence(lit(artists.count - sample_size), lit(artists.count)), 2, sample_size
    )
    row_numbers = aggregate(upper_bounds, array().cast("array<bigint>"), sample_next)
    samples = crawls.select("run_id", posexplode(row_numbers).alias("place", "number"))
    return samples.join(numbered, "number").select(
        "run_id", (col("place") + 1).alias("draw_no"), "name_key", "artist_name"
    )


def compare_observations(pairs: DataFrame) -> DataFrame:
    """Add `drift` and `tags_changed` by comparing current values to `old_listeners` and `old_tags`."""
    return pairs.withColumns(
        {
            "drift": listener_drift(col("old_listeners"), col("listeners")),
            "tags_changed": tags_changed("old_tags", "tags"),
        }
    )


def is_significant_change(max_drift: float = MAX_LISTENER_DRIFT) -> Column:
    """Return whether the tags changed or the drift is strictly greater than `max_drift`."""
    return (col("drift") > max_drift) | col("tags_changed")


def refresh_existing(
    crawls: DataFrame,
    responses: DataFrame,
    log: DataFrame,
    max_drift: float = MAX_LISTENER_DRIFT,
) -> DataFrame:
    """Return a log row for each known artist whose refreshed data changed significantly."""
    documents = decode_artist_info(responses.filter(col("phase") == REFRESH_PHASE))
    lookups = write_scratch(
        documents.join(crawls.select("run_id", "run_ts"), "run_id").select(
            "*", name_key("requested")
        )
    )
    history = prefilter(log, name_key(), lookups.rows.select("name_key"), lookups.count)
    baseline = get_latest_baseline(history).select(
        "name_key",
        col("listeners").alias("old_listeners"),
        col("tags").alias("old_tags"),
    )
    compared = compare_observations(lookups.rows.join(baseline, "name_key"))
    return compared.filter(is_significant_change(max_drift)).select(
        "run_id",
        "requested",
        "run_ts",
        "artist_name",
        "mbid",
        "listeners",
        "playcount",
        sort_array("tags").alias("tags"),
        "bio_summary",
        lit(REFRESH).alias("source"),
        lit("").alias("discovery_tag"),
        "drift",
        "tags_changed",
    )
