"""Decode the raw API responses landed by the fetcher (one row per request attempt)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_remove,
    coalesce,
    col,
    json_object_keys,
    lit,
    lower,
    posexplode,
    struct,
    transform,
)

from tagflow.config import CHART_SEED, DEFAULT_CRAWL, MIN_LISTENERS, CrawlSettings
from tagflow.functions.json_text import (
    is_valid_json,
    variant_to_string,
    prevent_inlining,
    parse_valid_json,
)
from tagflow.functions.tags import empty_tags, normalize_tags
from tagflow.functions.text import clean_bio, strip_text, to_count

# API methods and the crawl phases that call them.
TOP_TAGS = "tag.getTopTags"
CHART = "chart.getTopArtists"
TAG_ARTISTS = "tag.getTopArtists"
ARTIST_INFO = "artist.getInfo"
DISCOVERY_PHASE = "discovery"
REFRESH_PHASE = "refresh"

REQUEST_KEY_COLUMNS = ("run_id", "phase", "method", "request_key", "page")
MAX_ATTEMPTS = 4

# Counts are read as strings because the API returns both numbers and strings. Text fields are read
# as variants so that values of the wrong type can be detected. List entries are read as strings and
# parsed individually so that a malformed entry does not affect the others.
_ARTIST_BODY_DDL = """artist struct<
    name: variant,
    mbid: variant,
    stats: struct<listeners: string, playcount: string>,
    tags: struct<tag: array<string>>,
    bio: struct<summary: variant>>"""
_CHART_ENTRY_DDL = "name variant, mbid variant, listeners string, playcount string"


def is_terminal_attempt() -> Column:
    """Check whether an attempt is terminal (data or an API error), not a retryable failure."""
    within_retry_limit = col("attempt").between(0, MAX_ATTEMPTS - 1)
    return within_retry_limit & (col("http_status") == 200) & is_valid_json(col("body"))


def has_valid_payload() -> Column:
    """Check whether a terminal body is a non-empty object with no `error` key. Never null."""
    keys = json_object_keys("body")
    return array_max(transform(keys, lambda key: key == "error")).eqNullSafe(False)


def get_terminal_responses(responses: DataFrame) -> DataFrame:
    """Return the earliest terminal `attempt` and its `body` per request. Supports streaming."""
    terminal_attempts = responses.filter(is_terminal_attempt())
    first_attempt = F.min(struct("attempt", "body")).alias("first")
    # This is a sort-based aggregation, which is fastest with the most selective column first.
    by_request = terminal_attempts.groupBy(
        "request_key", "page", "run_id", "phase", "method"
    )
    return by_request.agg(first_attempt).select(*REQUEST_KEY_COLUMNS, "first.*")


def get_successful_responses(responses: DataFrame) -> DataFrame:
    """Return one row per request whose terminal response contains data.

    API errors are terminal too, so a success that follows one is ignored.
    """
    return get_terminal_responses(responses).filter(has_valid_payload())


def decode_top_tags(responses: DataFrame) -> DataFrame:
    """Return each crawl's seed tags with the `page` and `pos` of their first occurrence."""
    entries = _explode_list_entries(responses, TOP_TAGS, "toptags", "tag")
    tags = entries.withColumn(
        "tag", prevent_inlining(lower(_stripped_entry_name()))
    ).filter(col("tag") != "")
    first_position = F.min(struct("page", "pos")).alias("first")
    return (
        tags.groupBy("run_id", "tag")
        .agg(first_position)
        .select("run_id", "tag", "first.*")
    )


def decode_chart(responses: DataFrame) -> DataFrame:
    """Parse each crawl's chart pages into one typed row per entry."""
    entries = _explode_list_entries(responses, CHART, "artists", "artist")
    return entries.withColumn(
        "entry", prevent_inlining(parse_valid_json("entry", _CHART_ENTRY_DDL))
    ).select(
        "run_id",
        "page",
        "pos",
        strip_text(variant_to_string(col("entry.name"))).alias("artist_name"),
        coalesce(variant_to_string(col("entry.mbid")), lit("")).alias("mbid"),
        to_count("entry.listeners").alias("listeners"),
        to_count("entry.playcount").alias("playcount"),
    )


def seed_rows(chart: DataFrame, min_listeners: int = MIN_LISTENERS) -> DataFrame:
    """Build each crawl's untagged seed rows from chart artists with at least `min_listeners`.

    Artists are deduplicated by case-insensitive name, keeping the earliest chart position.
    """
    eligible = chart.filter(
        (col("artist_name") != "") & (col("listeners") >= min_listeners)
    )
    entry = struct("page", "pos", "artist_name", "mbid", "listeners", "playcount")
    deduped = eligible.groupBy("run_id", lower("artist_name")).agg(
        F.min(entry).alias("entry")
    )
    return deduped.select(
        "run_id",
        "entry.*",
        empty_tags().alias("tags"),
        lit("").alias("bio_summary"),
        lit(CHART_SEED).alias("source"),
        lit(CHART_SEED).alias("discovery_tag"),
    )


def decode_tag_artists(
    responses: DataFrame, width: int = DEFAULT_CRAWL.artists_per_tag
) -> DataFrame:
    """Return ranked tag-to-artist edges, limited to the top `width` positions per tag."""
    first_pages = responses.filter(col("page") == 1)
    entries = _explode_list_entries(first_pages, TAG_ARTISTS, "topartists", "artist")
    edges = entries.filter(col("pos") <= width).select(
        "run_id",
        col("request_key").alias("tag"),
        "pos",
        prevent_inlining(_stripped_entry_name()).alias("artist_name"),
    )
    return edges.filter(col("artist_name") != "")


def filter_artist_lookups(responses: DataFrame) -> DataFrame:
    """Filter responses to first-page `artist.getInfo` attempts."""
    return responses.filter((col("method") == ARTIST_INFO) & (col("page") == 1))


def flatten_artist_bodies(responses: DataFrame, *extra_columns: Column) -> DataFrame:
    """Flatten terminal artist responses into typed columns, using defaults for missing fields."""
    artist = col("artist")
    name = coalesce(variant_to_string(artist["name"]), col("request_key"))
    tag_names = transform(artist["tags"]["tag"], _extract_name)
    parsed = responses.withColumn(
        "artist", prevent_inlining(parse_valid_json("body", _ARTIST_BODY_DDL)["artist"])
    )
    return parsed.select(
        "run_id",
        "phase",
        col("request_key").alias("requested"),
        strip_text(name).alias("artist_name"),
        coalesce(variant_to_string(artist["mbid"]), lit("")).alias("mbid"),
        to_count(artist["stats"]["listeners"]).alias("listeners"),
        to_count(artist["stats"]["playcount"]).alias("playcount"),
        normalize_tags(tag_names).alias("tags"),
        clean_bio(variant_to_string(artist["bio"]["summary"])).alias("bio_summary"),
        *extra_columns,
    )


def decode_artist_info(responses: DataFrame) -> DataFrame:
    """Return one document per successful artist lookup, using the API's corrected artist name."""
    return flatten_artist_bodies(
        get_successful_responses(filter_artist_lookups(responses))
    )


@dataclass(frozen=True)
class CrawlPages:
    """Decoded discovery-phase responses for one or more crawls.

    Documents below the listener threshold are never traversed and are filtered out. The rest have
    a `leads` column: the distinct, non-empty tags that the crawl follows from them, in order.
    """

    seed_artists: DataFrame
    seed_tags: DataFrame
    tag_artists: DataFrame
    documents: DataFrame

    @classmethod
    def decode(
        cls, responses: DataFrame, settings: CrawlSettings = DEFAULT_CRAWL
    ) -> "CrawlPages":
        """Lazily decode raw responses into the four DataFrames."""
        discovery = responses.filter(col("phase") == DISCOVERY_PHASE)
        documents = decode_artist_info(discovery).filter(
            col("listeners") >= settings.min_listeners
        )
        return cls(
            seed_artists=seed_rows(decode_chart(discovery), settings.min_listeners),
            seed_tags=decode_top_tags(discovery),
            tag_artists=decode_tag_artists(discovery, settings.artists_per_tag),
            documents=documents.withColumn(
                "leads", array_remove(array_distinct("tags"), "")
            ),
        )


def _explode_list_entries(
    responses: DataFrame, method: str, parent: str, field: str
) -> DataFrame:
    """Explode `parent.field` in a method's discovery responses into `entry` and 1-based `pos`."""
    matching = responses.filter(
        (col("method") == method) & (col("phase") == DISCOVERY_PHASE)
    )
    entries = parse_valid_json("body", f"{parent} struct<{field}: array<string>>")[
        parent
    ][field]
    return (
        get_successful_responses(matching)
        .select(
            "run_id", "request_key", "page", posexplode(entries).alias("pos", "entry")
        )
        .withColumn("pos", col("pos") + 1)
    )


def _extract_name(entry: Column) -> Column:
    return variant_to_string(parse_valid_json(entry, "name variant")["name"])


def _stripped_entry_name() -> Column:
    return strip_text(_extract_name(col("entry")))
