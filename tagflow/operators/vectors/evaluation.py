"""Unsupervised encoder evaluation: artists with similar biography embeddings should share tags."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    avg,
    col,
    count_if,
    explode,
    lit,
    posexplode,
    try_divide,
)

from tagflow.functions.tags import tag_set
from tagflow.functions.text import bio_hash, has_text
from tagflow.operators.skew import auto_salted_join
from tagflow.operators.vectors.embedding import Encoder, embed_text, is_usable_vector
from tagflow.operators.vectors.index import all_neighbours
from tagflow.operators.vectors.packed import usable_vectors
from tagflow.session import run_concurrently
from tagflow.sources.scratch import materialize, write_scratch

NEIGHBOURS = 10
# Each missed neighbour changes an overlap by at most 1, so the agreement error is below 0.02.
RECALL = 0.98

_TIER = "popularity_tier"


def compare_encoders(
    clean: DataFrame, stored: DataFrame, candidate: Encoder
) -> DataFrame:
    """Compute nearest-neighbour tag agreement per `encoder` (stored or candidate) and tier.

    Both encoders are evaluated on the same `artists`: those with at least one tag and a usable
    stored vector for their current biography. Overlap is the fraction of an artist's distinct tags
    that another artist also has. `agreement` is the mean overlap with each artist's ten approximate
    nearest neighbours across all tiers. `chance` is the exact mean overlap with all other artists,
    so encoder quality is the lift of `agreement` over `chance`. Both are null if only one artist
    is eligible.
    """
    artist_bios = clean.filter(has_text("bio_summary")).select(
        "artist_name",
        bio_hash("bio_summary").alias("bio_hash"),
        "bio_summary",
        tag_set("tags").alias("tags"),
        _TIER,
    )
    usable = stored.filter(is_usable_vector(col("bio_embedding")))
    tagged = artist_bios.filter(array_size("tags") > 0)
    eligible = write_scratch(tagged.join(usable, ["artist_name", "bio_hash"]))
    artists = eligible.rows.select("artist_name", "tags", _TIER)

    embedded = eligible.rows.withColumn(
        "bio_embedding", embed_text("bio_summary", candidate)
    )
    stored_scores, candidate_scores = run_concurrently(
        clean.sparkSession,
        lambda: _agreement(artists, eligible.rows).withColumn("encoder", lit("stored")),
        lambda: _agreement(artists, embedded).withColumn("encoder", lit("candidate")),
    )
    encoders = explode(lit(["stored", "candidate"]))
    baselines = _random_baseline(artists, eligible.count).withColumn(
        "encoder", encoders
    )
    metrics = baselines.join(
        stored_scores.union(candidate_scores), ["encoder", _TIER], "left"
    )
    return metrics.select("encoder", _TIER, "artists", "agreement", "chance")


def _agreement(artists: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the mean tag overlap between artists and their nearest neighbours, per tier.

    All artists have the same number of neighbours, so the mean over pairs equals the mean over
    artists.
    """
    neighbours = materialize(
        all_neighbours(usable_vectors(vectors), NEIGHBOURS, RECALL)
    )
    neighbour_tags = artists.select(
        col("artist_name").alias("similar_name"), col("tags").alias("held")
    )
    pairs = auto_salted_join(
        neighbours, neighbour_tags, ["similar_name"], spread_by="query"
    )
    overlap = array_size(array_intersect("tags", "held")) / array_size("tags")
    tagged_pairs = pairs.join(
        artists.withColumnRenamed("artist_name", "query"), "query"
    )
    return tagged_pairs.groupBy(_TIER).agg(avg(overlap).alias("agreement"))


def _random_baseline(artists: DataFrame, count: int) -> DataFrame:
    """Compute the expected tag overlap with a random other artist, per tier.

    Tag counts avoid a self-join: each tag is shared with every other artist that has it.
    """
    exploded_tags = artists.select(
        _TIER, array_size("tags").alias("size"), posexplode("tags")
    )
    tag_stats = exploded_tags.groupBy("col", _TIER).agg(
        F.count("*").alias("holders"),
        count_if(col("pos") == 0).alias("artists"),
        F.sum(1 / col("size")).alias("weight"),
    )
    other_artist_count = F.sum("holders").over(Window.partitionBy("col")) - 1
    overlaps = tag_stats.withColumn("shared", col("weight") * other_artist_count)
    chance = try_divide(F.sum("shared") / F.sum("artists"), lit(count - 1))
    return overlaps.groupBy(_TIER).agg(
        F.sum("artists").alias("artists"), chance.alias("chance")
    )
