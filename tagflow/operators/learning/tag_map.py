"""Compute a coarse-to-fine, force-directed 2D layout of all tags."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, floor

from tagflow.functions.matrices import rechunk_batches
from tagflow.operators.learning.tag_space import TagSpace
from tagflow.operators.vectors.cells import Cells
from tagflow.sources.scratch import materialize

# Regions only provide initial tag positions, and are laid out using a single dense matrix.
_INITIAL_REGIONS = 400
_TAGS_PER_PATCH = 256
_PULL, _PUSH, _MOVES_PER_STEP = 0.15, 0.02, 20


def compute_tag_layout(artists: DataFrame) -> DataFrame:
    """Compute `x` and `y` coordinates for every tag, placing co-occurring tags close together.

    Tags are first clustered into regions by embedding, and the regions are positioned using the
    edges between them. Each tag is then attracted to its graph neighbours and repelled by nearby
    tags, for about log2(tags per region) distributed iterations. Adjacent points end up about one
    unit apart, so the layout grows with the number of tags.
    """
    space = TagSpace.learn(artists)
    tag_count = max(space.vectors.count, 1)
    region_count = min(math.ceil(4 * math.sqrt(tag_count)), _INITIAL_REGIONS)
    extent = math.sqrt(tag_count) / 2
    region_extent = 4 * math.sqrt(tag_count / region_count)
    positions = materialize(
        space.listed()
        .join(_region_positions(space, region_count), "tag")
        .select(
            "tag",
            "artists",
            (col("x") * extent + col("vector")[0] * region_extent).alias("x"),
            (col("y") * extent + col("vector")[1] * region_extent).alias("y"),
        )
    )
    for step in range(max(2, math.ceil(math.log2(tag_count / region_count)))):
        positions = materialize(
            _refine_layout(positions, space.link_lists, *("xy", "yx")[step % 2])
        )
    return positions


def _refine_layout(
    positions: DataFrame, adjacency_lists: DataFrame, strip_axis: str, sort_axis: str
) -> DataFrame:
    """Move each tag towards its graph neighbours, favouring closer ones, and away from nearby tags.

    Nearby tags are found by partitioning the layout into strips, then into patches with equal tag
    counts. The strip axis alternates between iterations so that patch boundaries do not persist.
    """
    # Edges are symmetric within a block, so each block needs only the positions of its own tags.
    members = adjacency_lists.select("block", "tag").join(
        positions.drop("artists"), "tag"
    )
    # A cogroup loses shared columns when both sides derive from the same DataFrame.
    lists = adjacency_lists.select("block", "tag", "others", "weights")
    blocks = members.groupBy("block").cogroup(
        lists.toDF(*lists.columns).groupBy("block")
    )
    attraction_sums = blocks.applyInArrow(
        _sum_attraction, "tag string, pull double, to_x double, to_y double"
    )
    targets = attraction_sums.groupBy("tag").agg(
        *((F.sum(name) / F.sum("pull")).alias(name) for name in ("to_x", "to_y"))
    )
    sort_keys = [floor(col(strip_axis) / math.sqrt(_TAGS_PER_PATCH)), sort_axis, "tag"]
    return (
        positions.join(targets, "tag", "left")
        .withColumns({f"to_{axis}": coalesce(f"to_{axis}", axis) for axis in "xy"})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(_optimize_patches, "tag string, artists bigint, x double, y double")
    )


def _sum_attraction(members: pa.Table, lists: pa.Table) -> pa.Table:
    """Sum the attraction weights and weighted neighbour positions for each tag in a block."""
    tags = members["tag"].combine_chunks()
    neighbours = lists["others"].combine_chunks()
    points = members["x"].to_numpy() + 1j * members["y"].to_numpy()
    row_indices = pc.list_parent_indices(neighbours).to_numpy()
    sources = points[pc.index_in(lists["tag"], tags).to_numpy()]
    targets = points[pc.index_in(pc.list_flatten(neighbours), tags).to_numpy()]
    attraction = pc.list_flatten(lists["weights"]).to_numpy() / (
        1 + abs(targets - sources[row_indices])
    )
    sums = [
        np.bincount(row_indices, attraction * factor)
        for factor in (1, targets.real, targets.imag)
    ]
    return pa.table([lists["tag"], *sums], ["tag", "pull", "to_x", "to_y"])


def _optimize_patches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for patch in rechunk_batches(batches, _TAGS_PER_PATCH):
        points = patch["x"].to_numpy() + 1j * patch["y"].to_numpy()
        targets = patch["to_x"].to_numpy() + 1j * patch["to_y"].to_numpy()
        for _ in range(_MOVES_PER_STEP):
            offsets = points[:, None] - points
            repulsion = (offsets / (abs(offsets) ** 2 + 0.1)).sum(axis=1)
            points = points + _PULL * (targets - points) + _PUSH * repulsion
        output_columns = [
            patch["tag"],
            patch["artists"],
            points.real.copy(),
            points.imag.copy(),
        ]
        yield from pa.table(output_columns, ["tag", "artists", "x", "y"]).to_batches()


def _region_positions(space: TagSpace, region_count: int) -> DataFrame:
    """Cluster tags into regions and return each `tag` with the `x` and `y` of its region."""
    vectors = space.vectors.rows
    spark = space.tags.sparkSession
    cells = Cells.learn(vectors, region_count, passes=1)
    with cells.routing(spark, 1) as nearest_cells:
        regions = materialize(
            vectors.select("name", nearest_cells[0]).toDF("tag", "group")
        )

    region_edges = (
        space.network.between(regions).groupBy("group", "other_group").sum("weight")
    )
    sources, targets, weights = (
        column.to_numpy() for column in region_edges.toArrow().columns
    )
    affinity = np.zeros((len(cells), len(cells)))
    affinity[sources, targets] = weights.astype(np.float32)
    x, y = _layout_regions(affinity).T
    positions = pa.table(
        {"group": np.arange(len(cells), dtype=np.int32), "x": x, "y": y}
    )
    return regions.join(broadcast(spark.createDataFrame(positions)), "group").drop(
        "group"
    )


def _layout_regions(affinity: np.ndarray) -> np.ndarray:
    """Lay out a few hundred regions as in t-SNE: connected regions attract and all pairs repel."""
    region_count = len(affinity)
    positions = np.random.default_rng(0).normal(0, 0.01, (region_count, 2))
    if region_count < 2:
        return positions
    attraction = affinity / np.maximum(affinity.sum(axis=1, keepdims=True), 1e-12)
    attraction = (attraction + attraction.T) / (
        2 * region_count
    ) + 0.02 / region_count**2
    velocity = np.zeros_like(positions)
    for step in range(300):
        squared_norms = (positions**2).sum(axis=1)
        kernel = 1 / (
            1 + squared_norms[:, None] + squared_norms - 2 * positions @ positions.T
        )
        np.fill_diagonal(kernel, 0)
        force = ((8 if step < 100 else 2) * attraction - kernel / kernel.sum()) * kernel
        velocity = 0.8 * velocity - region_count / 8 * (
            force.sum(axis=1)[:, None] * positions - force @ positions
        )
        positions = positions + velocity
    centred = positions - positions.mean(axis=0)
    return centred / centred.std()
