"""Tag co-occurrence, tag hierarchy and tag-based artist similarity."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    array_size,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    struct,
    when,
)

from tagflow.config import MIN_PAIR_ARTISTS
from tagflow.functions.tags import tag_set
from tagflow.operators.cleaning import artist_key
from tagflow.operators.cooccurrence import generate_pairs
from tagflow.operators.skew import salted_join, auto_salted_join, top_per_group
from tagflow.sources.scratch import materialize, write_scratch


@dataclass(frozen=True)
class TagOverlaps:
    """Artist counts per tag and per pair of co-occurring tags.

    `sizes` has `tag` and `artists`. `pairs` lists every pair in both directions, with `tag`,
    `other`, `artists`, `other_artists` and the shared `artist_count`.
    """

    sizes: DataFrame
    pairs: DataFrame
    tagged_artists: int

    @classmethod
    def count(
        cls, clean: DataFrame, min_artists: int = MIN_PAIR_ARTISTS
    ) -> "TagOverlaps":
        """Count overlaps from one row of `tags` per artist, dropping pairs below `min_artists`."""
        tag_sets = write_scratch(
            clean.groupBy(tag_set("tags").alias("tags")).agg(
                F.count("*").alias("artists")
            ),
            tagged=F.sum(when(array_size("tags") > 0, col("artists"))),
        )
        sizes = materialize(
            tag_sets.rows.select(explode("tags").alias("tag"), "artists")
            .groupBy("tag")
            .agg(F.sum("artists").alias("artists"))
        )
        pairs = (
            generate_pairs(tag_sets.rows, col("tags"), {"artist_count": col("artists")})
            .groupBy("a", "b")
            .agg(F.sum("artist_count").alias("artist_count"))
            .filter(col("artist_count") >= min_artists)
        )
        directions = []
        for side, other_side in ("ab", "ba"):
            size_col = f"{side}_artists"
            pairs = salted_join(
                pairs,
                sizes.toDF(side, size_col),
                [side],
                weight=size_col,
                spread_by=other_side,
            )
            directions.append(
                struct(
                    col(side).alias("tag"),
                    col(other_side).alias("other"),
                    col(size_col).alias("artists"),
                    col(f"{other_side}_artists").alias("other_artists"),
                )
            )
        symmetric_pairs = pairs.select(inline(array(*directions)), "artist_count")
        return cls(sizes, symmetric_pairs, tag_sets.measured["tagged"] or 0)


def related_tags(clean: DataFrame, count: int = 10) -> DataFrame:
    """Return each tag's top `count` related tags by Jaccard similarity, with their lift."""
    overlaps = TagOverlaps.count(clean)
    shared_count = col("artist_count")
    tag_size = col("artists")
    other_size = col("other_artists")
    lift = (
        shared_count.cast("double")
        * overlaps.tagged_artists
        / (tag_size.cast("double") * other_size)
    )
    scored = overlaps.pairs.select(
        "tag",
        col("other").alias("related_tag"),
        "artist_count",
        (shared_count / (tag_size + other_size - shared_count)).alias("jaccard"),
        lift.alias("lift"),
    )
    order = [desc("jaccard"), desc("artist_count"), "related_tag"]
    return top_per_group(scored, ["tag"], order, count).select(
        "tag", "rank", "related_tag", "artist_count", "jaccard", "lift"
    )


def tag_hierarchy(clean: DataFrame) -> DataFrame:
    """Build genre trees: a tag's parent is the smallest larger tag on at least 80% of its artists.

    Roots are found by pointer jumping, which doubles the distance covered in every iteration.
    """
    tag_size = col("artists")
    other_size = col("other_artists")
    is_parent_candidate = (other_size > tag_size) & (
        5 * col("artist_count") >= 4 * tag_size
    )
    parents = (
        TagOverlaps.count(clean)
        .pairs.groupBy("tag", "artists")
        .agg(
            F.min(when(is_parent_candidate, struct(other_size, "other")))[
                "other"
            ].alias("parent")
        )
    )
    unresolved_count = count_if(~col("at_root"))
    tree = write_scratch(
        parents.withColumns(
            {
                "root": coalesce("parent", "tag"),
                "depth": isnotnull("parent").cast("int"),
                "at_root": isnull("parent"),
            }
        ),
        climbing=unresolved_count,
    )
    while tree.measured["climbing"]:
        ancestors = tree.rows.select(
            col("tag").alias("root"), struct("root", "depth", "at_root").alias("above")
        )
        next_tree = auto_salted_join(
            tree.rows, ancestors, ["root"], spread_by="tag"
        ).select(
            "tag",
            "artists",
            "parent",
            "above.root",
            (col("depth") + col("above.depth")).alias("depth"),
            "above.at_root",
        )
        previous_tree = tree
        tree = write_scratch(next_tree, climbing=unresolved_count)
        previous_tree.discard()
    return tree.rows.drop("at_root")


def similar_artists_by_tags(
    clean: DataFrame, requests: DataFrame, count: int = 10
) -> DataFrame:
    """Return the artists most similar to each requested one, by Jaccard similarity of tag sets."""
    artists = materialize(
        clean.select(
            artist_key(), "artist_name", "listeners", tag_set("tags").alias("tags")
        )
    )
    probes = materialize(
        requests.select("request_id", artist_key())
        .join(artists, "artist_key")
        .select(
            "request_id",
            col("artist_name").alias("probe_name"),
            col("tags").alias("probe_tags"),
            explode("tags").alias("tag"),
        )
    )
    # Artists with identical tag sets get the same score, so only the top `count` per set can be
    # returned. Keep one extra in case the requested artist is among them.
    order = [desc("listeners"), "artist_name"]
    candidates = top_per_group(
        artists.drop("artist_key"), ["tags"], order, count + 1
    ).drop("rank")

    # The join yields one row per shared tag; deduplicate by keeping only the smallest shared tag.
    intersection_size = array_size("shared")
    union_size = array_size("tags") + array_size("probe_tags") - intersection_size
    candidate_tags = materialize(candidates).withColumn("tag", explode("tags"))
    scored = (
        auto_salted_join(candidate_tags, probes, ["tag"], spread_by="artist_name")
        .withColumn("shared", array_intersect("tags", "probe_tags"))
        .filter(col("tag") == array_min("shared"))
        .filter(col("artist_name") != col("probe_name"))
        .withColumns(
            {
                "shared_tags": intersection_size,
                "jaccard": intersection_size / union_size,
            }
        )
    )
    return top_per_group(
        scored, ["request_id"], [desc("jaccard"), *order], count
    ).select(
        "request_id",
        "rank",
        col("artist_name").alias("similar_name"),
        "shared_tags",
        "jaccard",
    )
