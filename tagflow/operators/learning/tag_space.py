"""Learn tag embeddings from co-occurrence."""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    coalesce,
    col,
    lit,
    sqrt,
    transform,
    try_divide,
    xxhash64,
)

from tagflow.functions.matrices import pack_vectors, unit_rows, unpack_vectors
from tagflow.functions.tags import tag_set
from tagflow.operators.cooccurrence import generate_pairs
from tagflow.operators.network.graph import Network
from tagflow.operators.tag_stats import artists_per_tag
from tagflow.operators.vectors.index import VectorIndex
from tagflow.operators.vectors.packed import unpack_vector
from tagflow.operators.vectors.sums import Terms, sum_vectors
from tagflow.sources.scratch import (
    ScratchTable,
    materialize,
    create_scratch_folder,
    write_scratch,
)

TAG_DIMS = 64

_DIFFUSION_STEPS = 4
_SELF_WEIGHT = 0.1


@dataclass(frozen=True)
class TagSpace:
    """Clean-table tags with their artist counts, packed unit embeddings and co-occurrence graph."""

    tags: DataFrame
    vectors: ScratchTable
    network: Network
    link_lists: DataFrame

    @classmethod
    def learn(cls, artists: DataFrame) -> "TagSpace":
        """Learn embeddings by propagating random vectors along edges (FastRP; Chen et al., 2019).

        Each step combines a tag's vector with those of its neighbours, so tags with similar
        neighbours get similar embeddings even if they never co-occur. Pair weights are normalised
        by the length of the artist's tag list, and very common neighbours are down-weighted.
        """
        tag_sets = materialize(artists.select(tag_set("tags").alias("tags")))
        tags = materialize(artists_per_tag(tag_sets))
        pair_weight = try_divide(lit(1), array_size("tags") - 1)
        pairs = generate_pairs(tag_sets, col("tags"), {"weight": pair_weight})
        network = Network.of(pairs.groupBy("a", "b").agg(F.sum("weight")))

        scaled_weights = transform(
            "weights", lambda weight: weight / sqrt("strength")
        ).alias("pulls")
        adjacency_lists = materialize(network.link_lists())
        neighbours = adjacency_lists.select("tag", "block", "others", scaled_weights)
        tag_blocks = tags.join(
            neighbours.groupBy("tag").agg(F.min("block").alias("block")), "tag", "left"
        )
        self_weight = array(_SELF_WEIGHT * sqrt("artists"))
        block = coalesce("block", xxhash64("tag"))
        self_loops = tag_blocks.select("tag", block, array("tag"), self_weight).toDF(
            *neighbours.columns
        )
        edges = neighbours.union(materialize(self_loops))

        def build_terms(chunk: pa.Table) -> Terms:
            if "total" in chunk.column_names:
                vectors = unpack_vectors(chunk["total"], np.float64)
            else:
                vectors = _random_vectors(chunk["tag"].to_pylist())
            return Terms.listed(vectors, chunk["others"], chunk["pulls"])

        def propagate(sources: DataFrame) -> DataFrame:
            """Propagate vectors one step, pre-aggregating by block as most edges are intra-block."""
            partitioned = sources.repartition("block").sortWithinPartitions("block")
            return sum_vectors(partitioned, build_terms, finish=unit_rows)

        embeddings = propagate(edges)
        for _ in range(_DIFFUSION_STEPS - 1):
            embeddings = propagate(
                edges.join(embeddings.withColumnRenamed("key", "tag"), "tag")
            )

        @arrow_udf("binary")
        def to_float32(packed_vectors: pa.Array) -> pa.Array:
            return pack_vectors(
                unpack_vectors(packed_vectors, np.float64).astype(np.float32)
            )

        vectors = embeddings.select("key", to_float32("total")).toDF("name", "vector")
        return cls(tags, write_scratch(vectors), network, adjacency_lists)

    def listed(self) -> DataFrame:
        """Return each `tag` with its `artists` count and its `vector` unpacked to an array."""
        vectors = self.vectors.rows.select("name", unpack_vector("vector")).toDF(
            "tag", "vector"
        )
        return self.tags.join(vectors, "tag")


def _random_vectors(tags: list[str]) -> np.ndarray:
    """Generate a deterministic pseudo-random unit vector for each tag by hashing its text."""
    digests = (hashlib.shake_128(tag.encode()).digest(TAG_DIMS) for tag in tags)
    return unit_rows(unpack_vectors(digests, np.int8) + 0.5)


def tag_vectors(artists: DataFrame) -> DataFrame:
    """Return each tag's embedding and the most similar tag that it never co-occurs with.

    The match comes from an approximate nearest neighbour search that excludes co-occurring tags.
    `alike_tag` and its cosine similarity `alike_score` are null only for a tag that co-occurs with
    no other tag or with all of them.
    """
    space = TagSpace.learn(artists)
    index = VectorIndex.build(
        space.vectors.rows, create_scratch_folder(artists.sparkSession).path
    )
    queries = space.vectors.rows.join(
        space.network.tags.select("tag").toDF("name"), "name"
    )
    excluded_pairs = space.network.links.select("tag", "other").toDF("query", "name")
    matches = index.nearest_allowed(
        queries.withColumn("query", col("name")), excluded_pairs, recall=0.9
    )
    similar_tags = matches.drop("rank").toDF("tag", "alike_tag", "alike_score")
    return space.listed().join(similar_tags, "tag", "left")
