"""Reports on landed crawls: request outcomes, pending fetches and reachability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    when,
)

from tagflow.functions.json_text import variant_to_long, parse_valid_json
from tagflow.operators.skew import salted_join, auto_salted_join
from tagflow.operators.traversal import breadth_first_search
from tagflow.session import run_concurrently
from tagflow.sources.responses import (
    ARTIST_INFO,
    DISCOVERY_PHASE,
    REQUEST_KEY_COLUMNS,
    TAG_ARTISTS,
    CrawlPages,
    has_valid_payload,
    is_terminal_attempt,
)
from tagflow.sources.scratch import ScratchTable, materialize, read_scratch_tables

# API error code for an unknown artist or tag.
NOT_FOUND_CODE = 6


def request_outcomes(responses: DataFrame) -> DataFrame:
    """Count request outcomes and throttled attempts per crawl and method.

    Response bodies are classified map-side to avoid shuffling them.
    """
    error_code = variant_to_long(parse_valid_json("body", "error variant")["error"])
    outcome = (
        when(has_valid_payload(), "usable")
        .when(error_code == NOT_FOUND_CODE, "not_found")
        .otherwise("refused")
    )
    attempts = responses.select(
        *REQUEST_KEY_COLUMNS,
        "attempt",
        "http_status",
        when(is_terminal_attempt(), outcome).alias("outcome"),
    ).distinct()
    requests = attempts.groupBy(*REQUEST_KEY_COLUMNS).agg(
        min_by("outcome", when(isnotnull("outcome"), col("attempt"))).alias("outcome"),
        count("*").alias("attempts"),
        count_if(col("http_status") == 429).alias("throttled"),
    )
    terminal_outcomes = ("usable", "not_found", "refused")
    return requests.groupBy("run_id", "method").agg(
        count("*").alias("requests"),
        *(count_if(col("outcome") == name).alias(name) for name in terminal_outcomes),
        count_if(isnull("outcome")).alias("exhausted"),
        F.sum("attempts").alias("attempts"),
        F.sum("throttled").alias("throttled"),
    )


def next_fetch_list(responses: DataFrame) -> DataFrame:
    """Return the artists and tags that a crawl discovered but has no terminal response for."""
    pages = CrawlPages.decode(responses)
    mentions = (
        pages.seed_artists.select("run_id", lit(ARTIST_INFO), "artist_name")
        .union(pages.tag_artists.select("run_id", lit(ARTIST_INFO), "artist_name"))
        .union(pages.seed_tags.select("run_id", lit(TAG_ARTISTS), "tag"))
        .union(pages.documents.select("run_id", lit(TAG_ARTISTS), explode("leads")))
        .toDF("run_id", "method", "request_key")
    )
    first_pages = responses.filter(
        (col("phase") == DISCOVERY_PHASE) & (col("page") == 1)
    )
    attempts = first_pages.select(
        *mentions.columns, is_terminal_attempt().eqNullSafe(True).alias("decides")
    )
    requests = (
        mentions.unionByName(attempts, allowMissingColumns=True)
        .groupBy("run_id", "method", "request_key")
        .agg(
            F.max("decides").alias("decided"),
            count_if(isnull("decides")).alias("mentions"),
        )
    )
    reason = when(isnull("decided"), "never_asked").when(~col("decided"), "exhausted")
    return requests.select(
        "run_id", "method", "request_key", reason.alias("reason"), "mentions"
    ).filter(isnotnull("reason") & (col("mentions") > 0))


def extract_name_corrections(documents: DataFrame) -> DataFrame:
    """Return the requested artist names that the API corrected, with their corrections."""
    name = col("artist_name")
    requested = col("requested")
    corrections = materialize(
        documents.filter((name != "") & (name != requested))
        .groupBy("requested", "artist_name")
        .agg(count_distinct("run_id").alias("crawls"))
    )
    alias_counts = corrections.groupBy("artist_name").agg(count("*").alias("aliases"))
    kind = when(lower(name) == lower(requested), "case_only").otherwise("renamed")
    return salted_join(
        corrections,
        alias_counts,
        ["artist_name"],
        weight="aliases",
        spread_by="requested",
    ).select("requested", "artist_name", kind.alias("kind"), "crawls", "aliases")


def crawl_reach(responses: DataFrame) -> DataFrame:
    """Return every artist and tag reachable without crawl budgets, with its minimum `hops`.

    Tags are far fewer than artists, so the breadth-first search visits only tags, two hops at a
    time. An artist's distance is one more than that of the nearest tag that lists it.
    """
    pages = CrawlPages.decode(responses)
    artist_keys = ["run_id", "artist_name"]
    tag_keys = ["run_id", "tag"]
    seed_artists, tag_artists, artist_tags = run_concurrently(
        responses.sparkSession,
        lambda: materialize(
            pages.seed_artists.select(*artist_keys, lit(0).alias("hops"))
        ),
        lambda: materialize(pages.tag_artists.drop("pos")),
        lambda: materialize(pages.documents.select("run_id", "requested", "leads")),
    )

    artist_tags = artist_tags.toDF(*artist_keys, "leads")

    def get_min_hops(nodes: DataFrame) -> DataFrame:
        return nodes.groupBy(*nodes.columns[:2]).agg(
            F.min(nodes.columns[2]).alias("hops")
        )

    fetched_artists = auto_salted_join(
        tag_artists, artist_tags, artist_keys, spread_by="tag"
    )
    tag_edges = materialize(
        fetched_artists.select(*tag_keys, explode("leads").alias("lead")).distinct()
    )

    def expand_frontier(frontier: ScratchTable) -> DataFrame:
        neighbours = frontier.rows.join(tag_edges, tag_keys).select(
            "run_id", "lead", col("hops") + 2
        )
        return get_min_hops(neighbours.toDF(*tag_keys, "hops"))

    start_tags = pages.seed_tags.select(*tag_keys, lit(0).alias("hops"))
    seed_artist_tags = seed_artists.join(artist_tags, artist_keys).select(
        "run_id", explode("leads"), lit(1)
    )
    start_tags = get_min_hops(start_tags.union(seed_artist_tags))
    tags = read_scratch_tables(
        breadth_first_search(start_tags, expand_frontier, tag_keys)
    )
    reached_artists = tags.join(tag_artists, tag_keys).select(
        *artist_keys, col("hops") + 1
    )
    artists = get_min_hops(seed_artists.union(reached_artists))
    return (
        tags.select("run_id", lit("tag"), "tag", "hops")
        .union(artists.select("run_id", lit("artist"), "artist_name", "hops"))
        .toDF("run_id", "kind", "name", "hops")
    )
