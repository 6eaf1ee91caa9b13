"""Betweenness centrality for the tag network.

Runs a multi-source version of Brandes' algorithm over blocks of tags that are close in the network.
Each BFS level of a block is a matrix with a row per tag and a column per source. It holds the
shortest path counts of the tags at that distance, and 0 for all others.

Edges within a block are processed locally. Edges between two blocks are grouped into stars around
their higher-degree endpoints, and each star is shuffled as one row: the sum over its tags in the
sending block.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from tagflow.functions.compression import compress, decompress
from tagflow.functions.worker_memory import map_batches
from tagflow.operators.network.graph import TAGS_PER_BLOCK, Network
from tagflow.schemas import BINARY, DOUBLE, INT, columns
from tagflow.sources.scratch import (
    ScratchTable,
    materialize,
    read_scratch_tables,
    write_scratch,
)

# Maximum length of a tag's vector; additional sources are processed in sequential batches.
_SOURCES_AT_ONCE = 1_024
_BLOCKS_PER_TASK = 16

# A message from `peer` to `block`. A block sends itself its full matrix and its per-tag `sums`.
_MESSAGES = columns(block=INT, peer=INT, values=BINARY, sums=ArrayType(DOUBLE))
_ROUTE, _SENT, _HELD = range(3)

# Maps a block's tag numbers, incoming messages and current state to its next matrix and sums.
Step = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray | None]
]


def required_sample_size(tags: int, tolerance: float, failure_prob: float) -> int:
    """Return the number of sources needed to estimate every tag to within `tolerance`.

    The guarantee fails with probability at most `failure_prob`. Each source contributes between 0
    and 1 to a tag, so this uses Hoeffding's inequality with a union bound over tags.
    """
    return min(
        tags, math.ceil(math.log(2 * max(tags, 1) / failure_prob) / (2 * tolerance**2))
    )


def bridge_tags(
    network: Network, tolerance: float = 0.05, failure_prob: float = 0.01
) -> DataFrame:
    """Estimate each tag's betweenness: its share of the shortest paths between other tags.

    Samples `required_sample_size` sources by hash: about 3,800 for a million tags. The result is
    exact if the sample covers all tags.
    """
    size = network.size
    sources = required_sample_size(network.size, tolerance, failure_prob)
    if size < 3:
        return network.tags.select("tag", "degree", lit(0.0).alias("betweenness"))
    tags = network.numbered()
    routes = materialize(_build_routes(network, tags))
    sample = (
        tags.orderBy(xxhash64("tag"), "tag").limit(sources).select("number").toArrow()
    )
    source_ids = np.sort(sample["number"].to_numpy())

    sums: list[ScratchTable] = []
    for source_batch in np.split(
        source_ids, range(_SOURCES_AT_ONCE, sources, _SOURCES_AT_ONCE)
    ):
        bfs = _MultiSourceBFS(routes, size, source_batch)
        if dependencies := bfs.trace_back(bfs.count_paths()):
            exploded = read_scratch_tables(dependencies).select(
                "block", posexplode("sums")
            )
            tag_id = col("block").cast("long") * TAGS_PER_BLOCK + col("pos")
            batch_sums = exploded.groupBy(tag_id.alias("number")).agg(
                F.sum("col").alias("sum")
            )
            sums.append(write_scratch(batch_sums))
        for level in dependencies:
            level.discard()
    score = least(F.sum("sum") * (size / sources / (size - 1) / (size - 2)), lit(1.0))
    estimates = (
        read_scratch_tables(sums).groupBy("number").agg(score.alias("betweenness"))
    )
    return (
        tags.join(estimates, "number", "left")
        .select("tag", "degree", "betweenness")
        .fillna(0.0)
    )


def _build_routes(network: Network, tags: DataFrame) -> DataFrame:
    """Build the routing table: tag `slots` and their star `centres` per `block` and `peer`.

    For an edge within a block, the centre is the slot of the other endpoint.
    """
    edges = network.between(
        tags.select("tag", struct("degree", "number").alias("group"))
    )
    src = col("group.number")
    dst = col("other_group.number")
    block, peer = (floor(tag_id / TAGS_PER_BLOCK).cast(INT) for tag_id in (src, dst))
    higher_degree_id = greatest("group", "other_group")["number"]
    centre = when(block == peer, dst % TAGS_PER_BLOCK).otherwise(higher_degree_id)
    endpoints = struct(
        (src % TAGS_PER_BLOCK).cast(INT).alias("slot"), centre.alias("centre")
    )
    block_edges = edges.groupBy(block.alias("block"), peer.alias("peer")).agg(
        sort_array(collect_set(endpoints)).alias("ends")
    )
    routes = block_edges.select(
        "block", "peer", "ends.slot", "ends.centre", lit(_ROUTE)
    )
    return routes.toDF("block", "peer", "slots", "centres", "kind")


@dataclass(frozen=True)
class _MultiSourceBFS:
    """A breadth-first search from each tag number in `sources`, in a network of `size` tags."""

    routes: DataFrame
    size: int
    sources: np.ndarray

    def count_paths(self) -> list[ScratchTable]:
        """Run the forward pass and return each level's path counts and outgoing messages."""
        levels = [self._exchange(partial(_start, self.sources), [], [])]
        while levels[-1].count:
            # A neighbour was either visited in one of the last two levels or is still unvisited.
            levels.append(self._exchange(_forward_step, levels[-1:], levels[-2:]))
        return levels[:-1]

    def trace_back(self, levels: list[ScratchTable]) -> list[ScratchTable]:
        """Run the backward pass and return per-tag dependency `sums` for all but the first level."""
        dependencies: list[ScratchTable] = []
        for level in reversed(levels[1:]):
            dependencies.append(
                self._exchange(_backward_step, dependencies[-1:], [level])
            )
            level.discard()
        return dependencies

    def _exchange(
        self, step: Step, messages: list[ScratchTable], state: list[ScratchTable]
    ) -> ScratchTable:
        rows = self.routes
        for kind, tables in ((_SENT, messages), (_HELD, state)):
            if tables:
                inputs = (
                    read_scratch_tables(tables)
                    .drop("sums")
                    .withColumn("kind", lit(kind))
                )
                inputs = inputs.where("block = peer") if kind == _HELD else inputs
                rows = rows.unionByName(inputs, allowMissingColumns=True)
        # Levels are sparse, so their size on disk does not indicate how many tasks they need.
        num_blocks = math.ceil(self.size / TAGS_PER_BLOCK)
        cores = rows.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(
            num_blocks, cores * math.ceil(num_blocks / cores / _BLOCKS_PER_TASK)
        )
        partitioned = rows.repartitionById(num_tasks, "block").sortWithinPartitions(
            "block", "peer", "kind"
        )
        shape = min(self.size, TAGS_PER_BLOCK), len(self.sources)
        return write_scratch(
            map_batches(partitioned, partial(_step_blocks, step, shape), _MESSAGES)
        )


def _start(
    sources: np.ndarray, numbers: np.ndarray, *_: np.ndarray
) -> tuple[np.ndarray, None]:
    return (numbers[:, None] == sources).astype(np.float64), None


def _forward_step(
    _: np.ndarray, arrived: np.ndarray, reached: np.ndarray
) -> tuple[np.ndarray, None]:
    np.putmask(arrived, reached > 0, 0)
    return arrived, None


def _backward_step(
    _: np.ndarray, onward: np.ndarray, paths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Accumulate one level's dependencies. `onward` is a tag's dependency per incoming path."""
    coefficients = np.zeros_like(paths)
    reached = np.flatnonzero(paths > 0)
    coefficients.ravel()[reached] = 1 / paths.take(reached) + onward.take(reached)
    return coefficients, np.einsum("ij,ij->i", paths, onward)


def _step_blocks(
    step: Step, shape: tuple[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum each block's streamed messages, apply `step`, and yield the outgoing messages."""
    schema, (height, width) = to_arrow_schema(_MESSAGES), shape
    rows = (row for batch in batches for row in batch.to_struct_array())
    for block, block_rows in groupby(rows, lambda row: row["block"].as_py()):
        routes = {}
        incoming = np.zeros(shape)
        state = np.zeros(shape)
        for row in block_rows:
            peer = row["peer"].as_py()
            kind = row["kind"].as_py()
            if kind == _ROUTE:
                slots, centres = (
                    np.array(row[name].values) for name in ("slots", "centres")
                )
                star_ids = (
                    centres
                    if peer == block
                    else np.unique(centres, return_inverse=True)[1]
                )
                routes[peer] = (
                    slots,
                    star_ids,
                    height if peer == block else star_ids.max() + 1,
                )
            elif kind == _HELD:
                _decode_sparse_into(state, row["values"].as_py())
            else:
                slots, star_ids, num_stars = routes[peer]
                _accumulate_rows(
                    incoming,
                    slots,
                    _decode_sparse_into(
                        np.zeros((num_stars, width)), row["values"].as_py()
                    ),
                    star_ids,
                )
        matrix, sums = step(block * height + np.arange(height), incoming, state)
        is_active = matrix.any(axis=1)
        if is_active.any():
            yield pa.record_batch(
                [[block], [block], [_encode_sparse(matrix)], [sums]], schema=schema
            )
        for peer, (slots, star_ids, num_stars) in routes.items():
            if peer != block and (send_mask := is_active[slots]).any():
                message = np.zeros((num_stars, width))
                _accumulate_rows(message, star_ids[send_mask], matrix, slots[send_mask])
                yield pa.record_batch(
                    [[peer], [block], [_encode_sparse(message)], [None]], schema=schema
                )


def _accumulate_rows(
    totals: np.ndarray, targets: np.ndarray, matrix: np.ndarray, rows: np.ndarray
) -> None:
    for target, row in zip(targets.tolist(), rows.tolist()):
        total = totals[target]
        total += matrix[row]


def _encode_sparse(matrix: np.ndarray) -> bytes:
    """Compress a matrix as its nonzero values followed by a bitmap of their positions."""
    is_nonzero = matrix != 0
    return compress(matrix[is_nonzero].tobytes() + np.packbits(is_nonzero).tobytes())


def _decode_sparse_into(matrix: np.ndarray, encoded: bytes) -> np.ndarray:
    values, bitmap = np.split(
        np.frombuffer(decompress(encoded), np.uint8), [-matrix.size // 8]
    )
    matrix.ravel()[np.unpackbits(bitmap, count=matrix.size).view(bool)] = values.view(
        np.float64
    )
    return matrix
