"""Entity resolution: merge clean rows that are confirmed aliases into one record per artist."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    sort_array,
    upper,
)

from tagflow.functions.measures import popularity_tier
from tagflow.functions.tags import empty_tags
from tagflow.functions.text import strip_text
from tagflow.operators.cleaning import precedence_key
from tagflow.operators.crawl_reports import extract_name_corrections
from tagflow.operators.log_reports import recover_seed_hidden_tags
from tagflow.operators.network.components import (
    artist_identity_clusters,
    connected_components,
)
from tagflow.operators.skew import salted_join, auto_salted_join
from tagflow.operators.tag_stats import tag_spelling_variants
from tagflow.schemas import MERGED_CATALOGUE
from tagflow.session import run_concurrently
from tagflow.sources.scratch import materialize


def merged_catalogue(
    clean: DataFrame, log: DataFrame, documents: DataFrame
) -> DataFrame:
    """Merge each artist's clean rows and union their tags, using canonical tag spellings.

    Rows match if their names differ only in case and surrounding whitespace, or are transitively
    linked by confirmed aliases. The highest-precedence row supplies the name and audience counts,
    which are never summed. Untagged chart entries are backfilled with their last tags in the log.
    """
    aliases, recovered, variants = run_concurrently(
        clean.sparkSession,
        lambda: connected_components(
            confirmed_aliases(
                extract_name_corrections(documents), artist_identity_clusters(log)
            )
        ),
        lambda: recover_seed_hidden_tags(log).select("artist_name", "recovered_tags"),
        lambda: tag_spelling_variants(clean).select("tag", "canonical_tag"),
    )
    tags = concat(
        coalesce("tags", empty_tags()), coalesce("recovered_tags", empty_tags())
    )
    members = materialize(
        clean.join(recovered, "artist_name", "left")
        .withColumn("node", _name_key("artist_name"))
        .join(aliases, "node", "left")
        .select(
            coalesce("label", "node").alias("artist"),
            precedence_key(through="artist_name").alias("row"),
            tags.alias("tags"),
        )
    )
    artists = members.groupBy("artist").agg(
        F.max("row").alias("winner"),
        sort_array(collect_list("row.artist_name")).alias("names"),
    )
    return (
        artists.join(_merge_tags(members, variants), "artist", "left")
        .select("winner.*", "names", coalesce("tags", empty_tags()).alias("tags"))
        .withColumn("popularity_tier", popularity_tier(col("listeners")))
        .select(MERGED_CATALOGUE.names)
    )


def confirmed_aliases(corrections: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the name key pairs linked by both a service name correction and external IDs.

    Neither signal is reliable alone: the service may correct to a different artist with the same
    name, and different artists may share IDs.
    """
    lookup = materialize(clusters.select("name_key", "cluster_name"))
    pairs = materialize(
        corrections.select(_name_key("requested"), _name_key("artist_name"))
        .toDF("asked", "answered")
        .filter(col("asked") != col("answered"))
        .distinct()
    )
    for key, other in ("asked", "answered"), ("answered", "asked"):
        pairs = auto_salted_join(
            pairs, lookup.toDF(key, f"{key}_cluster"), [key], spread_by=other
        )
    confirmed = pairs.filter(col("asked_cluster") == col("answered_cluster"))
    return confirmed.select("asked", "answered")


def _name_key(col_name: str) -> Column:
    return upper(strip_text(col_name))


def _merge_tags(members: DataFrame, variants: DataFrame) -> DataFrame:
    exploded = members.select("artist", explode(array_compact("tags")).alias("tag"))
    spellings = materialize(
        exploded.groupBy("tag").count().join(variants, "tag", "left")
    )
    with_canonical = salted_join(
        exploded, spellings, ["tag"], weight="count", spread_by="artist"
    )
    merged_tags = sort_array(collect_set(coalesce("canonical_tag", "tag")))
    return with_canonical.groupBy("artist").agg(merged_tags.alias("tags"))
