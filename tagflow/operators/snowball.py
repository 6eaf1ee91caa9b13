"""Artist discovery by an ordered, budget-limited traversal of the artist-tag graph.

The traversal is defined by two FIFO queues. It dequeues the next artist or, if there is none, the
next tag; an artist enqueues its unseen tags, and a tag its unseen artists. Two properties allow
this to be expressed as joins:

* The traversal is breadth-first, so the visit order (`turn`) of an artist or tag follows from its
  path, the list positions that led to it. Paths sort by length and then lexicographically.
* A budget only ends the traversal early and never reorders it, so whole levels are expanded and
  the exact cutoff is computed afterwards.

All crawls are processed together, and no step shuffles an entire crawl into a single task.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    struct,
    when,
)

from tagflow.config import CHART_SEED, DEFAULT_CRAWL, SNOWBALL, CrawlSettings
from tagflow.operators.skew import number_rows, salted_join, auto_salted_join
from tagflow.session import run_concurrently
from tagflow.sources.responses import CrawlPages
from tagflow.sources.scratch import (
    ScratchTable,
    materialize,
    read_scratch_tables,
    write_scratch,
)

# Budgets are denormalized onto every row to avoid joins on the heavily skewed `run_id` key.
_CRAWL = ("run_id", "run_ts", "max_new_artists", "max_tags")

# First element of a path: top tags are enqueued before anything reached from the chart.
_FROM_TOP_TAGS = 0
_FROM_CHART = 1
_START_LENGTH = 3

# Up to this many crawls, the scan is filtered by run ID and per-level row counts allow early
# stopping. Above it, every crawl is traversed in full, with the same result.
MAX_TALLIED_CRAWLS = 10_000


@dataclass(frozen=True)
class CrawlResult:
    """The result of traversing a set of crawls.

    `seed_rows` and `discovered` are the output log rows, with tags as arrays. `queued` has one
    row per crawl with `artists_queued` and `tags_queued` at the time the traversal stopped.
    """

    seed_rows: DataFrame
    discovered: DataFrame
    queued: DataFrame


def snowball(
    crawls: DataFrame, responses: DataFrame, settings: CrawlSettings = DEFAULT_CRAWL
) -> CrawlResult:
    """Traverse each crawl's responses until it has `max_new_artists` rows or its queues empty."""
    budget_rows = crawls.select("run_id", "max_new_artists").take(
        MAX_TALLIED_CRAWLS + 1
    )
    budgets = dict(budget_rows) if len(budget_rows) <= MAX_TALLIED_CRAWLS else None
    if budgets is not None:
        responses = responses.filter(col("run_id").isin(list(budgets)))
    pages = CrawlPages.decode(responses, settings)
    documents, entries = run_concurrently(
        crawls.sparkSession,
        lambda: materialize(pages.documents),
        lambda: materialize(_list_entries(pages).join(crawls, "run_id")),
    )
    visits = _traverse_levels(entries, documents, budgets)
    sequenced = materialize(_assign_sequence_numbers(visits))
    cutoffs = materialize(_find_budget_cutoffs(sequenced))

    emitted = (
        _join_cutoffs(sequenced.filter(isnotnull("requested")), cutoffs)
        .filter((col("seq") <= col("max_new_artists")) & _within_tag_budget())
        .withColumn("seq", col("seq") - col("seeds"))
        .select("run_id", "requested", "seq", "run_ts", "discovery_tag")
    )
    discovered = emitted.join(documents, ["requested", "run_id"]).select(
        "run_id",
        "seq",
        "run_ts",
        "artist_name",
        "mbid",
        "listeners",
        "playcount",
        "tags",
        "bio_summary",
        lit(SNOWBALL).alias("source"),
        "discovery_tag",
    )
    seeds = entries.filter(col("source") == CHART_SEED)
    seed_rows = seeds.select(*pages.seed_artists.columns, "run_ts")
    queued = crawls.select("run_id").join(
        _count_queued(visits, sequenced, cutoffs), "run_id", "left"
    )
    return CrawlResult(seed_rows, discovered, queued.fillna(0))


def _list_entries(pages: CrawlPages) -> DataFrame:
    """Union the artists listed under each `tag` with the start nodes (a `turn` but no tag).

    Each seed tag is represented as the only tag of a placeholder artist with a null name.
    """

    def initial_turn(origin: int) -> Column:
        return _turn(array(lit(origin), "page", "pos"))

    chart = pages.seed_artists.select("*", initial_turn(_FROM_CHART))
    top_tags = pages.seed_tags.select(
        "run_id", initial_turn(_FROM_TOP_TAGS), array("tag").alias("seed_tags")
    )
    start_nodes = chart.unionByName(top_tags, allowMissingColumns=True)
    return start_nodes.unionByName(pages.tag_artists, allowMissingColumns=True)


def _traverse_levels(
    entries: DataFrame, documents: DataFrame, budgets: Mapping[str, int | None] | None
) -> DataFrame:
    """Return every artist that may be enqueued, with its `turn`, `leads` and `corrected_key`.

    Artists are deduplicated case-insensitively, and `requested` holds the first spelling seen. A
    crawl stops expanding once the number of enqueued artists whose name needed no correction
    reaches its budget, since each of those is guaranteed to map to a distinct row.
    """
    artist_lookup = documents.select(
        "run_id", "requested", "leads", lower("artist_name").alias("corrected_key")
    )
    requests = entries.select(
        *_CRAWL, "tag", "pos", "turn", "discovery_tag", "seed_tags", "artist_name"
    ).withColumnRenamed("artist_name", "requested")
    listings = materialize(
        auto_salted_join(
            requests,
            artist_lookup,
            ["requested", "run_id"],
            spread_by="tag",
            how="left",
        )
        .withColumns(
            {"name_key": lower("requested"), "leads": coalesce("seed_tags", "leads")}
        )
        .drop("seed_tags")
    )
    run_id_if_canonical = when(col("corrected_key") == col("name_key"), col("run_id"))
    # The sketch is sized to track every crawl, so its counts are exact.
    counts_by_run = call_function(
        "approx_top_k", run_id_if_canonical, *[lit(len(budgets or ()) + 1)] * 2
    )

    start_nodes = listings.filter(isnotnull("turn")).drop("tag", "pos")
    levels = [write_scratch(start_nodes, tally=counts_by_run)]
    row_counts = Counter()
    is_active = lit(True)
    while levels[-1].count:
        if budgets is not None:
            row_counts.update(dict(levels[-1].measured["tally"]))
            active_runs = [
                run_id
                for run_id, budget in budgets.items()
                if row_counts[run_id] < (budget or 0)
            ]
            if not active_runs:
                break
            is_active = col("run_id").isin(active_runs)
        next_level = (
            _expand_tags(levels, listings).filter(is_active).select(start_nodes.columns)
        )
        levels.append(write_scratch(next_level, tally=counts_by_run))
    return read_scratch_tables(levels)


def _expand_tags(levels: Sequence[ScratchTable], listings: DataFrame) -> DataFrame:
    """Return the unvisited artists listed under tags first seen in the last level.

    Visited tags and artists enter the same aggregations with a null turn, avoiding two anti-joins.
    """
    tags = _candidate_tags(levels[-1].rows)
    if len(levels) > 1:
        visited_tags = _candidate_tags(read_scratch_tables(levels[:-1])).drop("turn")
        tags = tags.unionByName(visited_tags, allowMissingColumns=True)
    candidate = struct(
        _child_turn(),
        col("tag").alias("discovery_tag"),
        "requested",
        "corrected_key",
        "leads",
    )
    candidates = (
        _min_per_unseen_key(tags, "tag", "turn")
        .select("tag", "run_id", "turn")
        .join(listings.drop("turn"), ["tag", "run_id"])
        .select("name_key", *_CRAWL, candidate.alias("offer"))
        .unionByName(
            read_scratch_tables(levels).select("name_key", *_CRAWL),
            allowMissingColumns=True,
        )
    )
    return _min_per_unseen_key(candidates, "name_key", "offer").select("*", "offer.*")


def _candidate_tags(artists: DataFrame) -> DataFrame:
    """Return one row per artist and `tag`, with the `turn` the tag would get via that artist."""
    exploded = artists.select(*_CRAWL, "turn", posexplode("leads").alias("pos", "tag"))
    return exploded.select("tag", *_CRAWL, _child_turn())


def _min_per_unseen_key(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Return the minimum `value` per key and crawl, dropping groups that contain a null value."""
    grouped = rows.groupBy(key, *_CRAWL)
    minimums = grouped.agg(
        F.min(value).alias(value), bool_or(isnull(value)).alias("seen")
    )
    return minimums.filter(~col("seen")).drop("seen")


def _join_cutoffs(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    return salted_join(df, cutoffs, ["run_id"], weight="turns", spread_by="turn")


def _assign_sequence_numbers(visits: DataFrame) -> DataFrame:
    """Assign `seq` within each budget: all tags, and separately seed rows then emitted rows.

    An artist with a document is emitted unless an earlier one was corrected to the same name. Only
    emitted rows have a `requested` name, and only seed rows have a null `turn`.
    """
    first_visit = F.min(struct("turn", "requested", "discovery_tag")).alias("first")
    emitted = (
        visits.filter(isnotnull("corrected_key"))
        .groupBy("corrected_key", *_CRAWL)
        .agg(first_visit)
        .select(*_CRAWL, "first.*")
    )
    seeds = visits.filter(_is_chart_artist() & isnotnull("name_key")).select(*_CRAWL)
    artists = emitted.unionByName(seeds, allowMissingColumns=True).withColumn(
        "is_tag", lit(False)
    )
    tags = _min_per_unseen_key(_candidate_tags(visits), "tag", "turn").withColumn(
        "is_tag", lit(True)
    )
    combined = artists.unionByName(tags, allowMissingColumns=True)
    return number_rows(combined, ["run_id", "is_tag"], "turn", "seq")


def _find_budget_cutoffs(sequenced: DataFrame) -> DataFrame:
    """Find the points at which each crawl exhausts its budgets.

    `room` is the number of rows it may emit in addition to its `seeds`. `last_tag` is the turn of
    the last tag within budget, and `last_artist` the turn that exhausts the artist budget, if any.
    """
    is_tag_in_budget = col("is_tag") & (
        _is_seed_tag() | (col("seq") <= col("max_tags"))
    )
    is_last_artist = ~col("is_tag") & (col("seq") == col("max_new_artists"))
    seed_count = count_if(isnull("turn"))
    return sequenced.groupBy("run_id").agg(
        count("*").alias("turns"),
        seed_count.alias("seeds"),
        (greatest(F.max("max_new_artists"), lit(0)) - seed_count).alias("room"),
        F.max(when(is_tag_in_budget, col("turn"))).alias("last_tag"),
        F.max(when(is_last_artist, col("turn"))).alias("last_artist"),
    )


def _count_queued(
    visits: DataFrame, sequenced: DataFrame, cutoffs: DataFrame
) -> DataFrame:
    """Count the artists and tags each crawl had enqueued by the time it stopped."""
    artists = visits.filter(isnotnull("name_key")).select("run_id", "turn", lit(False))
    queue_entries = (
        sequenced.filter("is_tag").select("run_id", "turn", "is_tag").union(artists)
    )

    has_capacity = col("room") > 0
    is_under_budget = isnull("last_artist")
    parent_turn = _parent_turn("turn")
    artist_before_cutoff = has_capacity & (
        is_under_budget | (parent_turn <= _parent_turn("last_artist"))
    )
    tag_before_cutoff = has_capacity & (
        is_under_budget | (parent_turn <= col("last_artist"))
    )
    is_artist_queued = _is_chart_artist() | (
        artist_before_cutoff & _within_tag_budget()
    )
    is_tag_queued = _is_seed_tag() | (
        tag_before_cutoff & (col("turn") <= col("last_tag"))
    )
    return (
        _join_cutoffs(queue_entries, cutoffs)
        .groupBy("run_id")
        .agg(
            count_if(~col("is_tag") & is_artist_queued).alias("artists_queued"),
            count_if(col("is_tag") & is_tag_queued).alias("tags_queued"),
        )
    )


def _turn(path: Column) -> Column:
    return struct(array_size(path).alias("length"), path.alias("path")).alias("turn")


def _child_turn() -> Column:
    """Return the turn of the child node at `pos` in the current artist's or tag's list."""
    return _turn(array_append("turn.path", col("pos")))


def _parent_turn(turn_col: str) -> Column:
    """Return the turn of the node that enqueued this one, by dropping the last path element."""
    return _turn(F.slice(f"{turn_col}.path", 1, col(f"{turn_col}.length") - 1))


def _is_chart_artist() -> Column:
    return col("turn.length") == _START_LENGTH


def _is_seed_tag() -> Column:
    return (col("turn.length") == _START_LENGTH + 1) & (
        get("turn.path", 0) == _FROM_TOP_TAGS
    )


def _within_tag_budget() -> Column:
    """Check whether an artist comes from the chart or from a tag within the tag budget."""
    return _is_chart_artist() | (_parent_turn("turn") <= col("last_tag"))
