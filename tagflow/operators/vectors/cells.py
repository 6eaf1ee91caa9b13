"""Partitioning of the vector space into cells with one- or two-level k-means."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tagflow.functions.matrices import unit_rows, unpack_vectors
from tagflow.operators.vectors.packed import sample_vectors
from tagflow.operators.vectors.sums import Terms, sum_vectors

# Centroids are broadcast, and at 768 dimensions this many take 48 MiB. Larger cell counts use a
# second level, whose few centroids subdivide every first-level cell.
MAX_FLAT_CELLS = 16_384
_MAX_SCORES_PER_BATCH = 4_000_000
_FAMILY, _SPLIT_PASSES = 4, 4


@dataclass(frozen=True)
class Cells:
    """Residual quantizer: the centroid of cell `c * len(fine) + f` is `coarse[c] + fine[f]`."""

    coarse: np.ndarray
    fine: np.ndarray

    def __len__(self) -> int:
        return len(self.coarse) * len(self.fine)

    @classmethod
    def flat(cls, centroids: np.ndarray) -> "Cells":
        return cls(
            centroids.astype(np.float32), np.zeros((1, centroids.shape[1]), np.float32)
        )

    @classmethod
    def learn(cls, vectors: DataFrame, count: int, passes: int = 2) -> "Cells":
        """Fit about `count` cells, initialized from sampled vectors. Every pass scans all rows."""
        coarse = cls.flat(sample_vectors(vectors, min(count, MAX_FLAT_CELLS)))
        for _ in range(passes if len(coarse) > 1 else 0):
            coarse = coarse._moved_to_means(vectors, lambda unit_vectors: unit_vectors)
        if count <= MAX_FLAT_CELLS or len(coarse) < 2:
            return coarse

        def compute_residuals(unit_vectors: np.ndarray) -> np.ndarray:
            return unit_vectors - coarse.coarse[coarse.nearest(unit_vectors, 1).ravel()]

        num_fine = math.ceil(count / MAX_FLAT_CELLS)
        fine = cls.flat(compute_residuals(sample_vectors(vectors, num_fine, seed=1)))
        for _ in range(passes):
            fine = fine._moved_to_means(vectors, compute_residuals)
        return cls(coarse.coarse, fine.coarse)

    def closeness(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield point-by-cell score matrices in batches. The nearest cell scores highest."""
        squared_norms = (self.coarse**2).sum(axis=1)[:, None] + (self.fine**2).sum(
            axis=1
        )
        penalty = squared_norms / 2 + self.coarse @ self.fine.T
        num_batches = min(
            len(points), math.ceil(len(points) * len(self) / _MAX_SCORES_PER_BATCH)
        )
        for batch in np.array_split(points.astype(np.float32), num_batches):
            scores = (
                (batch @ self.coarse.T)[:, :, None]
                + (batch @ self.fine.T)[:, None]
                - penalty
            )
            yield scores.reshape(len(batch), -1)

    def nearest(self, points: np.ndarray, k: int) -> np.ndarray:
        """Return the `k` cells nearest to each point, in no particular order."""
        top_k = (
            np.argpartition(-scores, k - 1)[:, :k] for scores in self.closeness(points)
        )
        return np.vstack([cells.astype(np.int32) for cells in top_k])

    def shards(self, cell_sizes: np.ndarray, rows_per_shard: int) -> np.ndarray:
        """Return a shard ID per cell, grouping nearby cells into about `rows_per_shard` rows."""
        coarse_order = np.concatenate(list(_group_nearby_centroids(self.coarse)))
        order = (
            coarse_order[:, None] * len(self.fine) + np.arange(len(self.fine))
        ).ravel()
        offsets = np.cumsum(cell_sizes[order]) - cell_sizes[order]
        return (offsets // rows_per_shard)[np.argsort(order)]

    @contextmanager
    def routing(self, spark: SparkSession, k: int) -> Iterator[Column]:
        """Yield a column applying `nearest` to the packed `vector`. Write it inside the context."""
        broadcast_centroids = spark.sparkContext.broadcast((self.coarse, self.fine))

        @arrow_udf("array<int>")
        def route(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                cells = Cells(*broadcast_centroids.value).nearest(
                    unit_rows(unpack_vectors(vectors)), k
                )
                yield pa.ListArray.from_arrays(
                    np.arange(0, cells.size + 1, k), cells.ravel()
                )

        try:
            yield route("vector")
        finally:
            broadcast_centroids.unpersist()

    def _moved_to_means(
        self, vectors: DataFrame, transform: Callable[[np.ndarray], np.ndarray]
    ) -> "Cells":
        """Run one k-means iteration, dropping near-empty cells that are not worth probing."""

        def key_by_cell(chunk: pa.Table) -> Terms:
            points = transform(unit_rows(unpack_vectors(chunk["vector"])))
            return Terms.one_each(points, self.nearest(points, 1).ravel())

        sums = sum_vectors(vectors, key_by_cell, "int").toArrow().sort_by("key")
        cell_sizes = sums["members"].to_numpy()
        means = unpack_vectors(sums["total"], np.float64) / cell_sizes[:, None]
        return Cells.flat(means[8 * cell_sizes >= np.median(cell_sizes)])


def _group_nearby_centroids(centroids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield all centroid indices in small groups of neighbors, using bisecting k-means."""
    stack = [np.arange(len(centroids))]
    while stack:
        indices = stack.pop()
        points = centroids[indices] - centroids[indices].mean(axis=0)
        is_left = points @ points[(points**2).sum(axis=1).argmax()] > 0
        for _ in range(_SPLIT_PASSES):
            if len(indices) <= _FAMILY or is_left.all() or not is_left.any():
                yield indices
                break
            splits = indices[is_left], indices[~is_left]
            left_mean = points[is_left].mean(axis=0)
            right_mean = points[~is_left].mean(axis=0)
            is_left = (
                points @ (left_mean - right_mean)
                > (left_mean @ left_mean - right_mean @ right_mean) / 2
            )
        else:
            stack += splits
