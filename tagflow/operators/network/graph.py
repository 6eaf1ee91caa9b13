"""The tag graph, materialized for iterative message-passing algorithms."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
)

from tagflow.operators.skew import HotKeys, number_rows
from tagflow.sources.scratch import materialize, write_scratch

LINKS_PER_SALT = 50_000
TAGS_PER_BLOCK = 2_048
_LINKS_PER_LIST = 1_000


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, mapping its first two columns to `tag` and `other`."""
    first_col, second_col, *attribute_cols = edges.columns
    directions = [
        struct(col(src).alias("tag"), col(dst).alias("other"))
        for src, dst in ((first_col, second_col), (second_col, first_col))
    ]
    return edges.select(inline(array(*directions)), *attribute_cols)


@dataclass(frozen=True)
class Network:
    """An undirected, weighted graph materialized in shared scratch storage.

    `links` holds each edge in both directions as `tag`, `other` and `weight`. `tags` has `tag`,
    `degree` and `strength` (weighted degree). Joins on high-degree tags (`hubs`) are salted.
    """

    links: DataFrame
    tags: DataFrame
    size: int
    total_strength: float
    hubs: HotKeys | None

    @classmethod
    def of(cls, edges: DataFrame, links_per_salt: int = LINKS_PER_SALT) -> "Network":
        """Build a network from an edge list with two endpoint columns followed by a weight."""
        links = materialize(_symmetrize_edges(edges.toDF("a", "b", "weight")))
        degree = count("*").alias("degree")
        strength = F.sum("weight").alias("strength")
        tags = write_scratch(
            links.groupBy("tag").agg(degree, strength),
            top_degree=coalesce(F.max("degree"), lit(0)),
            strength=coalesce(F.sum("strength"), lit(0)),
        )
        hubs = None
        if tags.measured["top_degree"] > links_per_salt:
            hubs = HotKeys.of(tags.rows, ["tag"], "degree", links_per_salt)
        return cls(links, tags.rows, tags.count, tags.measured["strength"], hubs)

    @classmethod
    def of_pairs(cls, pairs: DataFrame) -> "Network":
        """Build a network from the pair table, weighted by shared artist count."""
        return cls.of(pairs.select("tag_a", "tag_b", "artist_count"))

    def attach(self, rows: DataFrame, values: DataFrame) -> DataFrame:
        """Join `values` to `rows` on `tag`. Hub salting assumes about one row per edge."""
        if self.hubs is None:
            return rows.join(values, "tag")
        return self.hubs.join(self.hubs.deal(rows, spread_by="other"), values)

    def send(self, values: DataFrame) -> DataFrame:
        """Join each row of `values` to the edges of its `tag`, adding `other` and `weight`."""
        return self.attach(self.links, values)

    def numbered(self) -> DataFrame:
        """Return each `tag` with its `degree`, `strength` and a 0-based `number` in cluster order.

        Each tag follows nearest-neighbour pointers towards a mutual pair. Tags whose walks end at
        the same pair form a cluster. Cluster quality does not affect correctness.
        """
        affinity = struct(try_divide("weight", sqrt("strength")), "tag")
        nearest_neighbours = (
            self.send(self.tags).groupBy("other").agg(F.max(affinity)["tag"])
        )
        next_hops = materialize(nearest_neighbours.toDF("at", "next"))
        walk = next_hops.toDF("tag", "at")
        for _ in range(2):
            walk = (
                walk.join(next_hops, "at")
                .select("tag", "at", "next")
                .toDF("tag", "last", "at")
            )
        sort_key = struct(least("last", "at").alias("family"), "tag").alias("place")
        clustered = materialize(self.tags.join(walk.select("tag", sort_key), "tag"))
        numbered = number_rows(clustered, [], "place", "number").drop("place")
        return materialize(numbered.withColumn("number", col("number") - 1))

    def link_lists(self) -> DataFrame:
        """Return adjacency lists (`others` and `weights`), one row per `tag` and `block`.

        Both directions of an edge go to the block of its lower-degree endpoint. Most tags therefore
        span few blocks, and a hub has one row per block, however many neighbours it has there.
        """
        vertices = self.numbered().select("tag", struct("degree", "number", "strength"))
        links = self.between(vertices.toDF("tag", "group"))
        lower = least("group", "other_group")
        higher = greatest("group", "other_group")
        shard = pmod(higher["number"], ceil(lower["degree"] / _LINKS_PER_LIST))
        block = floor(lower["number"] / TAGS_PER_BLOCK) + shard * self.size
        grouped = links.groupBy("tag", "group.strength", block.alias("block"))
        return grouped.agg(
            collect_list(struct("other", "weight")).alias("links")
        ).select(
            "tag",
            "block",
            "strength",
            col("links.other").alias("others"),
            col("links.weight").alias("weights"),
        )

    def between(self, groups: DataFrame) -> DataFrame:
        """Label each edge with the `group` of `tag` and the `other_group` of `other`."""
        reversed_links = self.send(groups).select(
            col("other").alias("tag"),
            col("tag").alias("other"),
            "weight",
            col("group").alias("other_group"),
        )
        return self.attach(reversed_links, groups)
