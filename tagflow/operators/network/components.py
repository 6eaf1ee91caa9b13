"""Connected components for the tag network and for artist names linked by external IDs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    shiftright,
    struct,
    substr,
    upper,
    when,
    xxhash64,
)

from tagflow.functions.matrices import rechunk_batches
from tagflow.functions.text import strip_text
from tagflow.operators.network.graph import Network
from tagflow.operators.skew import salted_join, auto_salted_join
from tagflow.sources.scratch import materialize, write_scratch

EDGES_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame, chunk_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each `node` of a two-column edge list with the `label` of its connected component.

    Each pass contracts the graph. Tasks collapse each chunk of edges into stars, each node takes
    the first of its star centres in a random order, and the remaining edges between different
    centres form the next graph. This removes a constant fraction of the nodes on average, so even a
    long path takes a logarithmic number of passes (randomised contraction; Bögeholz et al., 2020).
    """
    node_type = edges.schema[0].dataType.simpleString()
    labels_by_pass: list[DataFrame] = []
    while True:
        seed = lit(len(labels_by_pass))
        ranked = edges.toDF("a", "b").select(
            "a", "b", xxhash64("a", seed), xxhash64("b", seed)
        )
        stars = write_scratch(
            ranked.mapInArrow(
                lambda batches: _contract_to_stars(batches, chunk_edges),
                f"node {node_type}, centre {node_type}",
            )
        )
        labels = write_scratch(
            stars.rows.groupBy("node").agg(
                min_by("centre", struct(xxhash64("centre", seed), "centre")).alias(
                    "label"
                ),
                (F.min("centre") != F.max("centre")).alias("bridges"),
            ),
            bridges=count_if("bridges"),
        )
        labels_by_pass.append(labels.rows.drop("bridges"))
        if not labels.measured["bridges"]:
            break
        edges = (
            stars.rows.join(labels_by_pass[-1], "node")
            .select("centre", "label")
            .distinct()
            .join(labels_by_pass[-1].toDF("centre", "other"), "centre")
            .filter(col("label") != col("other"))
            .select(least("label", "other"), greatest("label", "other"))
            .distinct()
        )

    result = labels_by_pass.pop()
    for prev_labels in reversed(labels_by_pass):
        mapping = result.toDF("label", "final")
        relabelled = auto_salted_join(
            prev_labels, mapping, ["label"], spread_by="node", how="left"
        )
        result = materialize(
            relabelled.select("node", coalesce("final", "label").alias("label"))
        )
    return result


def _contract_to_stars(
    batches: Iterator[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node of its connected component within each chunk."""
    for chunk in rechunk_batches(batches, chunk_edges):
        endpoints = pa.chunked_array(chunk[0].chunks + chunk[1].chunks).combine_chunks()
        encoded = endpoints.dictionary_encode()
        nodes = encoded.dictionary
        endpoint_ids = encoded.indices.to_numpy()
        ranks = np.empty(len(nodes), np.int64)
        ranks[endpoint_ids] = np.concatenate([chunk[2].to_numpy(), chunk[3].to_numpy()])
        by_rank = np.argsort(ranks)
        centre = min_component_labels(
            len(nodes), *np.split(np.argsort(by_rank)[endpoint_ids], 2)
        )
        yield pa.record_batch(
            {"node": nodes.take(by_rank), "centre": nodes.take(by_rank[centre])}
        )


def min_component_labels(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node from 0 to `count` - 1 with the smallest node in its connected component."""
    labels = np.arange(count)
    while (labels[left] != labels[right]).any():
        endpoint_labels = labels[left], labels[right]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def tag_components(network: Network) -> DataFrame:
    """Return each tag's component, named after its smallest tag, with its tag and edge counts."""
    edges = network.links.filter(col("tag") < col("other")).select("tag", "other")
    labels = connected_components(edges).withColumnRenamed("node", "tag")
    components = (
        labels.join(network.tags, "tag")
        .groupBy("label")
        .agg(
            F.min("tag").alias("component"),
            F.count("*").alias("component_tags"),
            shiftright(F.sum("degree"), 1).alias("component_links"),
        )
    )
    result = salted_join(
        labels, components, ["label"], weight="component_tags", spread_by="tag"
    )
    return result.drop("label")


def artist_identity_clusters(log: DataFrame) -> DataFrame:
    """Cluster artist names that are transitively linked by shared external IDs."""
    name = upper(strip_text("artist_name"))
    external_id = strip_text("mbid")
    name_id_pairs = (
        log.filter(col("mbid") != "").select("artist_name", "mbid").distinct()
    )
    # Prefix the nodes so that a name cannot collide with an ID that has the same text.
    edges = name_id_pairs.filter((name != "") & (external_id != "")).select(
        concat(lit("n"), name), concat(lit("i"), external_id)
    )
    name_key = when(col("node").startswith("n"), substr("node", lit(2)))
    nodes = connected_components(edges).select("label", name_key.alias("name_key"))
    clusters = nodes.groupBy("label").agg(
        F.min("name_key").alias("cluster_name"),
        F.count("name_key").alias("cluster_names"),
        count_if(isnull("name_key")).alias("cluster_ids"),
    )
    names = nodes.filter(isnotnull("name_key"))
    result = salted_join(
        names, clusters, ["label"], weight="cluster_names", spread_by="name_key"
    )
    return result.drop("label")
