"""K-means clustering of artist embeddings, and artist-to-tag fit scores."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnull

from tagflow.functions.matrices import rechunk_batches, unit_rows, unpack_vectors
from tagflow.functions.tags import tag_set
from tagflow.functions.worker_memory import map_batches
from tagflow.operators.skew import HotKeys
from tagflow.operators.vectors.packed import CHUNK_ROWS, usable_vectors
from tagflow.operators.vectors.seeding import (
    sample_distant_vectors,
    nearest_centroid,
    init_centroids,
)
from tagflow.operators.vectors.sums import Terms, sum_vectors
from tagflow.sources.scratch import materialize

_MEMBERS_PER_SALT = 10_000


def artist_clusters(
    embeddings: DataFrame, num_clusters: int = 12, tolerance: float = 0.01
) -> DataFrame:
    """Return each artist's k-means cluster and its distance from that cluster's mean.

    Lloyd's algorithm runs over all vectors until the fraction that would be reassigned is at most
    `tolerance`. Initial centroids are sampled from all rows, so duplicate vectors add weight.
    """
    vectors = materialize(usable_vectors(embeddings))
    centroids = means = init_centroids(vectors, num_clusters)
    if len(centroids):
        means, _, _ = _lloyd_step(vectors, centroids, centroids)
        while True:
            next_means, sizes, num_reassigned = _lloyd_step(vectors, centroids, means)
            if sizes.all() and num_reassigned <= tolerance * sizes.sum():
                break
            centroids, means = means, next_means

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, CHUNK_ROWS):
            unit_vectors = unit_rows(unpack_vectors(chunk["vector"]))
            labels = nearest_centroid(unit_vectors, centroids)
            distance = np.linalg.norm(unit_vectors - means[labels], axis=1)
            columns = {
                "artist_name": chunk["name"],
                "cluster_no": labels,
                "distance": distance,
            }
            yield from pa.table(columns).to_batches()

    return vectors.mapInArrow(
        assign_clusters, "artist_name string, cluster_no int, distance double"
    )


def _lloyd_step(
    vectors: DataFrame, old: np.ndarray, new: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Compute the `new` cluster means, `old` cluster sizes and reassignment count in one pass.

    The centroid of an empty cluster is reinitialized to an input vector that is far from all means.
    """
    num_clusters = len(new)

    def key_by_transition(chunk: pa.Table) -> Terms:
        unit_vectors = unit_rows(unpack_vectors(chunk["vector"]))
        keys = nearest_centroid(unit_vectors, old) * num_clusters + nearest_centroid(
            unit_vectors, new
        )
        return Terms.one_each(unit_vectors, keys)

    transitions = np.zeros((num_clusters, num_clusters), np.int64)
    totals = np.zeros_like(new)
    for row in sorted(sum_vectors(vectors, key_by_transition, "int").collect()):
        transitions[divmod(row.key, num_clusters)] = row.members
        totals[row.key % num_clusters] += unpack_vectors([row.total], np.float64)[0]
    new_sizes = transitions.sum(axis=0)
    means = totals / np.maximum(new_sizes, 1)[:, None]
    has_mean = new_sizes > 0
    for empty_cluster in np.flatnonzero(~has_mean):
        means[empty_cluster] = sample_distant_vectors(
            vectors, means[has_mean], 1, seed=int(empty_cluster)
        )[0]
        has_mean[empty_cluster] = True
    return means, transitions.sum(axis=1), int(transitions.sum() - transitions.trace())


def tag_fit_scores(
    embeddings: DataFrame, clean: DataFrame, min_members: int = 3
) -> DataFrame:
    """Compute each artist's cosine similarity to the leave-one-out mean of each of its tags.

    A tag's vectors are summed once, and each member's own vector is subtracted from that total.
    The total is shuffled once per tag and salt, as a row that sorts before the member rows.
    """
    artist_tags = clean.select(
        col("artist_name").alias("name"), tag_set("tags").alias("tags")
    )
    artists = materialize(usable_vectors(embeddings).join(artist_tags, "name"))

    def key_by_tag(chunk: pa.Table) -> Terms:
        return Terms.listed(unit_rows(unpack_vectors(chunk["vector"])), chunk["tags"])

    totals = sum_vectors(artists, key_by_tag).withColumnRenamed("key", "tag")
    totals = materialize(totals.filter(col("members") >= min_members))
    hot_keys = HotKeys.of(totals, ["tag"], "members", _MEMBERS_PER_SALT)
    members = hot_keys.deal(
        artists.select("name", "vector", explode("tags").alias("tag")), "name"
    )
    ordered = (
        members.unionByName(hot_keys.copy(totals), allowMissingColumns=True)
        .repartition("tag", "_salt")
        .sortWithinPartitions("tag", isnull("members"))
    )
    schema = "artist_name string, tag string, members bigint, fit double"
    return map_batches(ordered, _score_members, schema)


def _score_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Score each member row against the preceding total row, skipping it if their tags differ."""
    last_total: list[pa.Table] = []
    for chunk in rechunk_batches(batches, CHUNK_ROWS):
        rows = pa.concat_tables([*last_total, chunk])
        is_total = rows["members"].is_valid().to_numpy()
        totals = rows.filter(is_total)
        members = rows.filter(~is_total)
        if not totals.num_rows:
            continue
        last_total = [totals.slice(totals.num_rows - 1)]
        total_idx = np.maximum(np.cumsum(is_total)[~is_total] - 1, 0)
        tag_matches = pc.equal(members["tag"], totals["tag"].take(total_idx)).to_numpy()
        members = members.filter(tag_matches)
        total_idx = total_idx[tag_matches]
        if not members.num_rows:
            continue
        unit_vectors = unit_rows(unpack_vectors(members["vector"]))
        sizes = totals["members"].to_numpy()[total_idx]
        sum_of_others = (
            unpack_vectors(totals["total"], np.float64)[total_idx] - unit_vectors
        )
        is_near_zero = np.abs(sum_of_others).max(axis=1) <= 1e-14 * sizes
        fit = pa.array(
            np.einsum("ij,ij->i", unit_vectors, unit_rows(sum_of_others)),
            mask=is_near_zero,
        )
        columns = [members["name"], members["tag"], sizes, fit]
        yield from pa.table(
            columns, ["artist_name", "tag", "members", "fit"]
        ).to_batches()
