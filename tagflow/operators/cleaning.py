"""Deduplicate the append-only log to one current row per artist."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, upper, when
from pyspark.sql.types import StructType

from tagflow.config import CHART_SEED, MIN_LISTENERS, REFRESH, SNOWBALL
from tagflow.functions.json_text import prevent_inlining
from tagflow.functions.measures import popularity_tier
from tagflow.functions.tags import parse_tags, tag_count
from tagflow.functions.text import has_text
from tagflow.schemas import ARTISTS_CLEAN, ARTISTS_RAW, TIMESTAMP, INT, columns

# Rows from the same run share a timestamp. Break ties by source (most complete first), then by the
# greatest value in these columns, so that the result is deterministic regardless of row order.
_SOURCE_RANKS = {SNOWBALL: 3, REFRESH: 2, CHART_SEED: 1}
_TIE_BREAK_COLUMNS = (
    "listeners",
    "playcount",
    "run_id",
    "artist_name",
    "mbid",
    "tags",
    "bio_summary",
    "discovery_tag",
    "source",
)


def artist_key() -> Column:
    """Return the key of the clean table: the upper-cased, untrimmed artist name."""
    return upper("artist_name").alias("artist_key")


def is_valid_observation() -> Column:
    """Return whether a log row has an artist name and enough listeners; never null."""
    has_min_listeners = isnotnull("listeners") & (col("listeners") >= MIN_LISTENERS)
    return has_text("artist_name") & has_min_listeners


def filter_valid_observations(log: DataFrame) -> DataFrame:
    """Filter the log to rows with an artist name and enough listeners."""
    return log.filter(is_valid_observation())


def precedence_key(through: str = "source") -> Column:
    """Return the sort key for deduplication; the row with the greatest struct is kept.

    Tie-break columns are included up to and including `through`. Rows that tie on this prefix match
    in all of its columns, so a job that needs no later column gets the same result without reading
    or shuffling biographies.
    """
    ranks = [
        when(col("source") == source, rank) for source, rank in _SOURCE_RANKS.items()
    ]
    source_rank = coalesce(*ranks, lit(0)).alias("source_rank")
    return struct("run_ts", source_rank, *_get_tie_break_columns(through))


def precedence_key_type(through: str = "source") -> StructType:
    """Return the schema of `precedence_key`, for tables that store deduplicated records."""
    tie_breaks = {
        name: ARTISTS_RAW[name].dataType for name in _get_tie_break_columns(through)
    }
    return columns(run_ts=TIMESTAMP, source_rank=INT, **tie_breaks)


def _get_tie_break_columns(through: str) -> tuple[str, ...]:
    return _TIE_BREAK_COLUMNS[: _TIE_BREAK_COLUMNS.index(through) + 1]


def get_latest_per_artist(
    df: DataFrame, through: str = "source", **extra_keys: Column
) -> DataFrame:
    """Return the latest record per artist, or per artist and `extra_keys` if given.

    Partial aggregation means each task shuffles only one row per key, however many it reads.
    Streaming DataFrames are also supported.
    """
    keys = [artist_key(), *(column.alias(name) for name, column in extra_keys.items())]
    latest = df.groupBy(*keys).agg(F.max(precedence_key(through)).alias("winner"))
    return latest.select("artist_key", *extra_keys, "winner.*")


def is_chart_seed() -> Column:
    """Return whether a deduplicated record came from the chart."""
    return col("source_rank") == _SOURCE_RANKS[CHART_SEED]


def with_derived_columns(df: DataFrame) -> DataFrame:
    """Parse `tags` and add `tag_count` and `popularity_tier` to deduplicated records."""
    parsed = df.withColumn("tags", prevent_inlining(parse_tags(col("tags"))))
    return parsed.withColumns(
        {
            "tag_count": tag_count("tags"),
            "popularity_tier": popularity_tier(col("listeners")),
        }
    )


def is_tagged_or_seed() -> Column:
    """Return whether a row from `with_derived_columns` belongs in the clean table; never null.

    Untagged chart seeds are kept because a later run enriches them.
    """
    return is_chart_seed() | (coalesce("tag_count", lit(0)) > 0)


def artists_clean(log: DataFrame) -> DataFrame:
    """Return each artist's latest row and tier, with no fallback to older rows if it is untagged."""
    latest = with_derived_columns(get_latest_per_artist(filter_valid_observations(log)))
    return latest.filter(is_tagged_or_seed()).select(ARTISTS_CLEAN.names)


def build_clean_without_text(log: DataFrame) -> DataFrame:
    """Build the clean table without biography and provenance columns, reading far less data."""
    latest = with_derived_columns(
        get_latest_per_artist(filter_valid_observations(log), through="tags")
    )
    output_columns = [name for name in ARTISTS_CLEAN.names if name in latest.columns]
    return latest.filter(is_tagged_or_seed()).select(output_columns)
