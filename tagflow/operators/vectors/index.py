"""Approximate nearest-neighbour search with an inverted-file (IVF) index.

Each vector is assigned to the cell of its nearest k-means centroid, and a query probes only its
nearest cells. The number of cells to probe (the depth) is calibrated at build time: an exact search
runs on a sample of the vectors, and the index records the recall at each depth, minus two standard
errors.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    md5,
    split,
    transform,
    unhex,
    xxhash64,
)

from tagflow.functions.matrices import pack_vectors, unit_rows, unpack_vectors
from tagflow.operators.skew import auto_salted_join, top_per_group
from tagflow.operators.vectors.cells import Cells
from tagflow.operators.vectors.search import (
    BLOCK_ROWS,
    MAX_BLOCK_ROWS,
    compressed,
    match_cells,
    nearest,
    rank_matches,
)
from tagflow.schemas import BINARY, DOUBLE, INT, LONG, STRING, columns
from tagflow.sources.scratch import (
    materialize,
    read_scratch_tables,
    create_scratch_folder,
    write_scratch,
)

_VECTORS = columns(name=STRING, vector=BINARY, cell=INT)
# Row n also stores the n-th centroid of each level, if any, and the recall achieved by probing
# the n + 1 nearest cells.
_CELLS = columns(cell=INT, coarse=BINARY, fine=BINARY, candidates=LONG, recall=DOUBLE)

# Up to this depth, use the index regardless of how few blocks the table has.
_SHALLOW = 4
_CALIBRATION_QUERIES = 256
_CALIBRATION_NEIGHBOURS = 10
# Maximum number of digests of heavily duplicated vectors to broadcast.
_MAX_CROWDS = 250_000
# Keep row groups small so that a search can skip those of the cells it does not probe.
_ROW_GROUP_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class VectorIndex:
    """A persisted index: all vectors sorted by cell, plus a small table of cell metadata."""

    vectors: DataFrame
    cells: Cells
    cell_sizes: np.ndarray
    recall_by_depth: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, location: str, cells: int | None = None
    ) -> "VectorIndex":
        """Build an index of packed vectors at `location`, which must not already contain one."""
        spark = vectors.sparkSession
        staged = write_scratch(vectors)
        quantizer = Cells.learn(staged.rows, cells or _cell_count(staged.count))
        with quantizer.routing(spark, 1) as nearest_cells:
            assigned = staged.rows.withColumn("cell", nearest_cells[0]).hint(
                "rebalance", "cell"
            )
            writer = assigned.sortWithinPartitions("cell").write
            writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
                f"{location}/vectors"
            )
        staged.discard()

        stored = spark.read.schema(_VECTORS).parquet(f"{location}/vectors")
        sizes = np.zeros(len(quantizer), np.int64)
        cell_ids = np.arange(len(quantizer), dtype=np.int32)
        cell_counts = stored.groupBy("cell").count().toArrow()
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        levels = [
            pa.concat_arrays(
                [pack_vectors(centroids), pa.nulls(len(quantizer), pa.binary())]
            )[: len(quantizer)]
            for centroids in (quantizer.coarse, quantizer.fine)
        ]
        arrays = [cell_ids, *levels, sizes, _measure_recall(stored, quantizer)]
        metadata = spark.createDataFrame(pa.table(arrays, _CELLS.names), _CELLS)
        metadata.coalesce(1).write.parquet(f"{location}/cells")
        return cls.open(spark, location)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "VectorIndex":
        """Load an index written by `build`."""
        cells = (
            spark.read.schema(_CELLS)
            .parquet(f"{location}/cells")
            .toArrow()
            .sort_by("cell")
        )
        levels = [cells[level].drop_null() for level in ("coarse", "fine")]
        centroids = [
            unpack_vectors(rows) if len(rows) else np.empty((0, 0)) for rows in levels
        ]
        return cls(
            spark.read.schema(_VECTORS).parquet(f"{location}/vectors"),
            Cells(*(matrix.astype(np.float32) for matrix in centroids)),
            cells["candidates"].to_numpy(),
            cells["recall"].to_numpy(),
        )

    def depth_for(self, recall: float, count: int) -> int:
        """Return how many cells to probe to reach `recall` and get `count` neighbours per query."""
        recall_depth = np.searchsorted(self.recall_by_depth, recall)
        count_depth = np.searchsorted(np.cumsum(np.sort(self.cell_sizes)), count + 1)
        return int(min(max(recall_depth, count_depth) + 1, len(self.cells)))

    def search(self, queries: DataFrame, count: int, recall: float) -> DataFrame:
        """Approximate the exact search, with a recall of roughly `recall` or better.

        A query is sent once to each shard (a range of neighbouring cells) that it probes.
        Falls back to exact search if the vectors are so weakly clustered that a query would probe
        a large part of the table.
        """
        depth = self.depth_for(recall, count)
        num_blocks = math.ceil(self.cell_sizes.sum() / BLOCK_ROWS)
        if not depth or depth > max(num_blocks, _SHALLOW):
            return nearest(queries, self.vectors.drop("cell"), count)
        return self._probe(queries, count, depth)

    def nearest_allowed(
        self, queries: DataFrame, excluded: DataFrame, recall: float
    ) -> DataFrame:
        """Return each query's best match, skipping the (`query`, `name`) pairs in `excluded`.

        Unmatched queries are retried at twice the depth until they find a match or have probed
        every cell, so a query with few exclusions probes only a few cells.
        """
        pending = write_scratch(queries)
        depth = self.depth_for(recall, 1)
        results = []
        if not (pending.count and depth):
            return nearest(queries.limit(0), self.vectors.drop("cell").limit(0), 1)
        assignments = self.vectors.select("name", "cell")
        exclusions = materialize(
            auto_salted_join(excluded, assignments, ["name"], spread_by="query")
        )
        while True:
            results.append(
                write_scratch(self._probe(pending.rows, 1, depth, exclusions))
            )
            if results[-1].count == pending.count or depth == len(self.cells):
                return read_scratch_tables(results)
            pending = write_scratch(
                pending.rows.join(results[-1].rows, "query", "left_anti")
            )
            depth = min(2 * depth, len(self.cells))

    def _probe(
        self,
        queries: DataFrame,
        count: int,
        depth: int,
        excluded: DataFrame | None = None,
    ) -> DataFrame:
        spark = queries.sparkSession
        with self.cells.routing(spark, depth) as nearest_cells:
            routed = materialize(
                compressed(queries.withColumn("visits", nearest_cells))
            )
        probed_cells = (
            routed.select(explode("visits")).distinct().toArrow()[0].to_pylist()
        )
        candidates = self.vectors
        if 2 * len(probed_cells) < len(self.cells):
            candidates = candidates.filter(col("cell").isin(probed_cells))

        rows_per_core = math.ceil(
            self.cell_sizes.sum() / spark.sparkContext.defaultParallelism
        )
        block_rows = min(max(2 * rows_per_core, BLOCK_ROWS), MAX_BLOCK_ROWS)
        shards = self.cells.shards(self.cell_sizes, block_rows // 2)
        shard_by_cell = split(lit(",".join(map(str, shards))), ",").cast("array<int>")
        shard_columns = {"home": col("cell"), "cell": shard_by_cell[col("cell")]}
        probed_shards = array_distinct(
            transform("visits", lambda cell_id: shard_by_cell[cell_id])
        )
        shard_queries = routed.withColumn("cell", explode(probed_shards)).withColumn(
            "visits",
            F.filter("visits", lambda cell_id: shard_by_cell[cell_id] == col("cell")),
        )
        query_counts = (
            shard_queries.groupBy("cell").agg(F.count("*").alias("queries")).toArrow()
        )
        candidate_counts = np.bincount(shards, self.cell_sizes).astype(np.int64)[
            query_counts["cell"].to_numpy()
        ]
        shard_sizes = spark.createDataFrame(
            query_counts.append_column("candidates", [candidate_counts])
        )
        matches = match_cells(
            shard_queries.join(broadcast(shard_sizes), "cell"),
            candidates.withColumns(shard_columns).join(broadcast(shard_sizes), "cell"),
            count,
            block_rows,
            None if excluded is None else excluded.withColumns(shard_columns),
        )
        return rank_matches(matches, count)


def _cell_count(rows: int) -> int:
    """Choose a cell count that balances query routing cost against cell scan cost.

    Sending a query to a cell costs as much as a thousand vector comparisons, so only small tables
    use cells with fewer vectors than that.
    """
    target_cells = max(rows / 1_024, min(rows / 64, 16))
    return math.ceil(min(target_cells, 2 * math.sqrt(rows)))


def _measure_recall(stored: DataFrame, cells: Cells) -> np.ndarray:
    """Estimate a lower confidence bound on recall at each probe depth."""
    sampled_names = (
        stored.select("name")
        .orderBy(xxhash64("name", lit(1)))
        .limit(_CALIBRATION_QUERIES)
    )
    sample = stored.join(broadcast(sampled_names), "name")
    queries = materialize(sample.select(col("name").alias("query"), "name", "vector"))
    matches = nearest(queries, stored.drop("cell"), _CALIBRATION_NEIGHBOURS)
    neighbour_cells = (
        stored.select(col("name").alias("similar_name"), "cell")
        .join(broadcast(matches), "similar_name")
        .groupBy("query")
        .agg(collect_list("cell").alias("cells"))
    )
    # Per-depth increments to the mean recall and the mean squared recall across queries.
    increments = np.zeros((2, len(cells)))
    query_rows = neighbour_cells.join(queries, "query").collect()
    for row in query_rows:
        [cell_scores] = next(cells.closeness(unit_rows(unpack_vectors([row.vector]))))
        depths = np.sort(
            [
                np.count_nonzero(cell_scores >= cell_scores[cell]) - 1
                for cell in row.cells
            ]
        )
        recall_levels = np.linspace(0, 1, len(depths) + 1)
        for power, increment in enumerate(increments, start=1):
            np.add.at(
                increment, depths, np.diff(recall_levels**power) / len(query_rows)
            )
    mean, mean_square = increments.cumsum(axis=1)
    standard_error = np.sqrt(
        np.maximum(mean_square - mean**2, 0) / max(len(query_rows), 1)
    )
    return np.maximum.accumulate(mean - 2 * standard_error).round(6)


def all_neighbours(
    vectors: DataFrame, count: int = 10, recall: float = 0.9
) -> DataFrame:
    """Find each packed vector's `count` approximate nearest neighbours using a temporary index.

    Ties are broken by ascending name, so only the first `count` + 1 copies of a duplicated vector
    can be neighbours. Only those copies are indexed, but every vector is queried.
    """
    staged = write_scratch(vectors)
    candidates = _limit_duplicates(staged.rows, count + 1).select("name", "vector")
    index = VectorIndex.build(
        candidates, create_scratch_folder(vectors.sparkSession).path
    )
    matches = index.search(staged.rows.withColumn("query", col("name")), count, recall)
    staged.discard()
    return matches


def _limit_duplicates(vectors: DataFrame, count: int) -> DataFrame:
    """Keep each vector's first `count` copies by name, shuffling only vectors over that limit."""
    hashed = vectors.withColumn("digest", unhex(md5("vector")))
    frequent_digests = write_scratch(
        hashed.groupBy("digest").count().filter(col("count") > count)
    )
    if not frequent_digests.count:
        return vectors
    if frequent_digests.count > _MAX_CROWDS:
        return top_per_group(hashed, ["digest"], ["name"], count)
    over_limit, within_limit = (
        hashed.join(broadcast(frequent_digests.rows), "digest", how)
        for how in ("semi", "anti")
    )
    return within_limit.unionByName(
        top_per_group(over_limit, ["digest"], ["name"], count).drop("rank")
    )
