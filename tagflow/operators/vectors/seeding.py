"""K-means centroid initialization over the full dataset with k-means|| (Bahmani et al., 2012)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, desc, lit, log, pmod, xxhash64

from tagflow.functions.matrices import closeness, unit_rows, unpack_vectors
from tagflow.operators.vectors.sums import Terms, sum_vectors

_PASSES = 5
_SAMPLES_PER_CLUSTER = 8
_ATTEMPTS = 8
_LLOYD_STEPS = 10
# Squared distances between unit vectors below this threshold are floating-point error.
_DISTANCE_EPSILON = 1e-10


def nearest_centroid(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    # Round so that identical vectors get the same assignment when two centroids tie.
    return closeness(unit_vectors, centroids).round(12).argmax(axis=1).astype(np.int32)


def init_centroids(vectors: DataFrame, k: int) -> np.ndarray:
    """Return `k` initial centroids for packed vectors, or fewer if distinct directions run out.

    Each pass samples candidates that are far from the existing ones. Each candidate is then
    replaced by the mean of its assigned vectors and weighted by their count, and the resulting few
    hundred points are clustered on the driver.
    """
    candidates, passes = np.empty((0, 0)), 0
    while passes < _PASSES or len(candidates) < k:
        samples = sample_distant_vectors(
            vectors, candidates, _SAMPLES_PER_CLUSTER * k, passes
        )
        if not len(samples):
            break
        candidates, passes = np.vstack([*candidates, *samples]), passes + 1
    if not len(candidates):
        return candidates

    def assign_to_candidates(chunk: pa.Table) -> Terms:
        unit_vectors = unit_rows(unpack_vectors(chunk["vector"]))
        return Terms.one_each(unit_vectors, nearest_centroid(unit_vectors, candidates))

    sums = sum_vectors(vectors, assign_to_candidates, "int").toArrow().sort_by("key")
    weights = sums["members"].to_numpy()
    points = unpack_vectors(sums["total"], np.float64) / weights[:, None]
    rng = np.random.default_rng(0)
    attempts = [_weighted_k_means(points, weights, k, rng) for _ in range(_ATTEMPTS)]
    return min(
        attempts,
        key=lambda centroids: np.float32(
            weights @ _squared_distances(points, centroids)
        ),
    )


def sample_distant_vectors(
    vectors: DataFrame, centroids: np.ndarray, count: int, seed: int
) -> np.ndarray:
    """Sample up to `count` new unit vectors, weighted by squared distance to the nearest centroid."""

    @arrow_udf("double")
    def squared_distance(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in batches:
            yield pa.array(
                _squared_distances(unit_rows(unpack_vectors(packed)), centroids)
            )

    # Weighted sampling without replacement: rank rows by weight divided by an exponential variate.
    uniform = (pmod(xxhash64("name", lit(seed)), lit(2**52)) + 0.5) / 2**52
    priority = (squared_distance("vector") if len(centroids) else lit(1.0)) / -log(
        uniform
    )
    scored = vectors.select("vector", priority.alias("speed"))
    selected = list(centroids)
    for row in scored.orderBy(desc("speed")).take(count):
        unit_vector = unit_rows(unpack_vectors([row.vector]))
        if not selected or _squared_distances(unit_vector, np.array(selected)).any():
            selected.append(unit_vector[0])
    return np.array(selected[len(centroids) :])


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = np.einsum("ij,ij->i", points, points) - 2 * closeness(
        points, centroids
    ).max(axis=1)
    return np.where(distances > _DISTANCE_EPSILON, distances, 0)


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ (best of several samples per centroid), then Lloyd iterations."""
    centroids = rng.choice(points, 1, p=weights / weights.sum())
    while (
        len(centroids) < k
        and (costs := weights * _squared_distances(points, centroids)).any()
    ):
        candidates = rng.choice(points, _ATTEMPTS, p=costs / costs.sum())
        inertias = [
            np.minimum(costs, weights * _squared_distances(points, c[None])).sum()
            for c in candidates
        ]
        centroids = np.vstack([centroids, candidates[np.float32(inertias).argmin()]])
    for _ in range(_LLOYD_STEPS):
        membership = (
            np.eye(len(centroids))[nearest_centroid(points, centroids)].T * weights
        )
        sizes = membership.sum(axis=1, keepdims=True)
        centroids = np.where(
            sizes > 0, membership @ points / np.maximum(sizes, 1), centroids
        )
    return centroids
