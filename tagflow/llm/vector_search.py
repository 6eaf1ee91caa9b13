"""Approximate maximum inner product search using multi-index hashing of learned binary codes.

Vectors are encoded as binary codes using a rotation learned by iterative quantisation (Gong and
Lazebnik, 2011). A query retrieves every code within a Hamming radius, and those candidates are
ranked by exact inner product. The radius is calibrated by measuring recall against brute force.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    exists,
    forall,
    lit,
    size,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tagflow.functions.matrices import rechunk_batches, pack_vectors, unit_rows
from tagflow.llm.batches import with_arrow_columns
from tagflow.llm.cell_index import CellIndex, Layout
from tagflow.llm.multi_index import (
    MultiIndex,
    TilingConfig,
    to_code_matrix,
    build_matches_table,
    deduplicate_by_id,
)
from tagflow.operators.skew import top_per_group
from tagflow.sources.scratch import ScratchTable, read_scratch_tables, write_scratch
from tagflow.sources.tables import empty_table

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
)
_COMPONENTS_PER_TASK = 4_000_000
_QUANTISATION_STEPS = 20


@dataclass(frozen=True)
class Rotation:
    """Encodes a vector as the signs of its projections after normalising and mean-centring it."""

    mean: np.ndarray
    axes: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, bits: int, seed: int) -> "Rotation":
        """Fit the rotation by alternately binarising the projections and refitting the axes."""
        normalised = unit_rows(sample)
        mean = normalised.mean(axis=0)
        centred = normalised - mean
        target = np.random.default_rng(seed).normal(size=(sample.shape[1], bits))
        for _ in range(_QUANTISATION_STEPS):
            left, _, right = np.linalg.svd(target, full_matrices=False)
            axes = left @ right
            target = centred.T @ np.sign(centred @ axes)
        return cls(mean, axes)

    def encode(self, df: DataFrame) -> DataFrame:
        def compute_codes(vectors: pa.Array) -> list[pa.Array]:
            signs = (unit_rows(_to_matrix(vectors)) - self.mean) @ self.axes > 0
            return [pack_vectors(np.packbits(signs, axis=1))]

        return with_arrow_columns(df, [col("vector")], compute_codes, "code binary")


def usable(vector: Column) -> Column:
    """Return the vector, or null if it is all zeros, empty, or has a null or non-finite component."""
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return when(is_finite & exists(vector, lambda x: x != 0), vector)


def find_nearest_vectors(
    items: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    recall: float = 0.95,
    bits: int = 128,
    fit_rows: int = 4096,
    calibration_queries: int = 256,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tiling: TilingConfig | None = None,
) -> DataFrame:
    """Return each query's approximate top `k` items by inner product: query_id, rank, id, score.

    The rotation is fitted on `fit_rows` vectors sampled by hash, and every item is indexed. The
    radius is the smallest at which `calibration_queries` sampled queries exceed `recall` by two
    standard errors, measured against a brute-force search of all items. A query with fewer than
    `k` matches is retried with a larger radius until it has `k` or all items have been searched.

    Queries are routed to the cells of a global index, unless the radius is so large that they
    would probe more cells than there are shards. In that case, each block of queries is searched
    against every shard.

    Scores are exact, in double precision, and ties are broken by the smaller ID. A query never
    matches an item with its own ID. Rows with a null ID or a vector that is not `usable` are
    ignored. Vectors of different lengths raise ValueError. Rows are deduplicated by ID, keeping
    the smallest vector. Other columns are not read, and the output is empty if either input is.
    """
    vector = usable(col(vector_column))
    columns = ("query_id", "rank", "id", "score")
    size_metrics = {"shortest": F.min(size("vector")), "longest": F.max(size("vector"))}
    item_table, query_table = (
        write_scratch(
            deduplicate_by_id(df, id_column, vector, "vector"), **size_metrics
        )
        for df in (items, queries)
    )
    if (
        len({*item_table.measured.values(), *query_table.measured.values()} - {None})
        > 1
    ):
        raise ValueError("all vectors must have the same length")
    if not item_table.count:
        empty_matches = empty_table(
            items.sparkSession, from_arrow_schema(_MATCH_SCHEMA)
        )
        return (
            _top_k_per_query(empty_matches, k)
            .select(*columns)
            .withColumnRenamed("id", id_column)
        )

    dimensions = item_table.measured["longest"]
    rotation = Rotation.learn(
        _to_matrix(_draw(item_table.rows, fit_rows, seed)["vector"]), bits, seed
    )
    indexed, pending = (
        write_scratch(rotation.encode(table.rows))
        for table in (item_table, query_table)
    )
    item_table.discard()
    query_table.discard()
    radius = _calibrate_radius(
        indexed.rows, _draw(pending.rows, calibration_queries, seed + 1), k, recall
    )

    rows_per_task = max(1, _COMPONENTS_PER_TASK // dimensions)
    tiling = tiling or TilingConfig(rows_per_task, rows_per_task)
    results: list[ScratchTable] = []
    layout = Layout.of(8 * ceil(bits / 8), indexed.count, tiling.shard_rows)
    index = None
    while True:
        if pending.count and layout.reach(radius) < indexed.count / tiling.shard_rows:
            index = index or CellIndex(indexed.rows, layout)
            bounded = pending.rows.withColumn("bound", lit(radius))
            matches = index.search(bounded, range(radius + 1), k, _inner_product_cost)
            matches = matches.select("query_id", "id", (-col("cost")).alias("score"))
        else:
            search = partial(_search_shard, k=k, radius=radius)
            matches = tiling.search(indexed, pending, search, _MATCH_SCHEMA)
        top_matches = write_scratch(
            _top_k_per_query(matches, k).select(*columns),
            complete=count_if(col("rank") == k),
        )
        if radius >= bits or top_matches.measured["complete"] == pending.count:
            return read_scratch_tables([*results, top_matches]).withColumnRenamed(
                "id", id_column
            )
        completed_ids = top_matches.rows.where(col("rank") == k).select("query_id")
        results.append(
            write_scratch(top_matches.rows.join(completed_ids, "query_id", "left_semi"))
        )
        pending = write_scratch(
            pending.rows.join(completed_ids.toDF("id"), "id", "left_anti")
        )
        radius += max(1, bits // 16) << len(results)


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches, ["query_id"], [desc("score"), "id"], k)


def _draw(df: DataFrame, count: int, seed: int) -> pa.Table:
    return df.orderBy(xxhash64("id", lit(seed)), "id").limit(count).toArrow()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return lists.flatten().to_numpy().reshape(len(lists), -1).astype(np.float64)


def _calibrate_radius(
    indexed: DataFrame, probes: pa.Table, k: int, target_recall: float
) -> int:
    """Return the smallest Hamming radius that meets the target recall on the probe queries."""
    if not probes.num_rows:
        return 0
    scan = partial(_scan, probes=probes, k=k)
    candidates = indexed.mapInArrow(
        scan, "query_id long, id long, score double, distance long"
    )
    ground_truth = (
        _top_k_per_query(candidates, k).select("query_id", "distance").toArrow()
    )
    if not ground_truth.num_rows:
        return 0
    _, probe_indices, neighbour_counts = np.unique(
        ground_truth["query_id"], return_inverse=True, return_counts=True
    )
    distances = ground_truth["distance"].to_numpy()
    for radius in range(distances.max()):
        recalls = np.bincount(probe_indices, distances <= radius) / neighbour_counts
        if recalls.mean() - 2 * recalls.std() / np.sqrt(len(recalls)) >= target_recall:
            return radius
    return int(distances.max())


def _scan(
    batches: Iterator[pa.RecordBatch], probes: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each probe's top matches per chunk by brute force, with their Hamming distances."""
    probe_ids = probes["id"].to_numpy()
    probe_codes = to_code_matrix(probes["code"])
    for chunk in rechunk_batches(batches, 8192):
        chunk = chunk.sort_by("id")
        ids, scores = (
            chunk["id"].to_numpy(),
            _to_matrix(probes["vector"]) @ _to_matrix(chunk["vector"]).T,
        )
        top_indices = np.array([_top_k_indices(row, k + 1) for row in scores])
        probe_indices, ranks = np.nonzero(ids[top_indices] != probe_ids[:, None])
        rows = top_indices[probe_indices, ranks]
        differing_bits = np.bitwise_count(
            to_code_matrix(chunk["code"])[rows] ^ probe_codes[probe_indices]
        )
        yield pa.record_batch(
            [
                probe_ids[probe_indices],
                ids[rows],
                scores[probe_indices, rows],
                differing_bits.sum(1, np.int64),
            ],
            ["query_id", "id", "score", "distance"],
        )


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the top `count` scores, highest first, breaking ties by lower index."""
    threshold = np.partition(scores, -count)[-count] if len(scores) > count else -np.inf
    candidates = np.flatnonzero(~(scores < threshold))
    return candidates[np.argsort(-scores[candidates], kind="stable")[:count]]


def _inner_product_cost(asked: pa.Table, items: pa.Table) -> Callable:
    queries = _to_matrix(asked["vector"])
    vectors = _to_matrix(items["vector"])
    return lambda query_rows, item_rows, distances: -np.einsum(
        "ij,ij->i", vectors[item_rows], queries[query_rows]
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int, radius: int) -> pa.Table:
    ids = shard["id"].to_numpy()
    vectors = _to_matrix(shard["vector"])
    index = MultiIndex(to_code_matrix(shard["code"]))
    codes = to_code_matrix(block["code"])
    queries = zip(
        block["id"].to_numpy(), _to_matrix(block["vector"]), codes, index.keys(codes)
    )
    matches = []
    for query_id, query, code, keys in queries:
        rows = index.within(code, keys, radius)
        rows = rows[ids[rows] != query_id]
        # Unlike a matrix product, einsum rounds equal vectors identically regardless of position.
        scores = np.einsum("ij,j->i", vectors.take(rows, axis=0), query)
        top_indices = _top_k_indices(scores, k)
        matches.append((ids[rows[top_indices]], scores[top_indices]))
    return build_matches_table(block, matches, _MATCH_SCHEMA)
