"""Per-tag network metrics: PageRank, hop distance and local clustering coefficient."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tagflow.operators.network.graph import Network
from tagflow.operators.traversal import breadth_first_search
from tagflow.sources.scratch import (
    ScratchTable,
    materialize,
    read_scratch_tables,
    write_scratch,
)

_STEPS_PER_JOB = 6


def tag_pagerank(
    network: Network, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute weighted PageRank, with each score's relative error bounded by `tolerance`.

    Edges are undirected, so the iteration has real eigenvalues and Chebyshev acceleration applies,
    which needs about a third of the steps of power iteration. Scores are scaled to a mean of 1
    during the computation.
    """
    teleport = 1 - damping
    # A self-loop on each tag carries its state through the aggregation, so every iteration reads
    # the previous one only once.
    self_loops = network.tags.select(
        "tag", col("tag").alias("other"), lit(0).alias("weight")
    )
    edges = materialize(network.links.unionByName(self_loops))
    is_self_loop = col("tag") == col("other")
    state_cols = ("strength", "score", "last")
    state_aggs = [
        F.max(when(is_self_loop, col(name))).alias(name) for name in state_cols
    ]
    contributions = F.sum(col("score") * col("weight") / col("strength"))
    power_step = (teleport + damping * contributions).alias("plain")

    def update_scores(state: DataFrame, momentum: float) -> DataFrame:
        aggregated = (
            network.attach(edges, state)
            .groupBy(col("other").alias("tag"))
            .agg(*state_aggs, power_step)
        )
        return aggregated.select(
            "tag",
            "strength",
            "plain",
            (col("last") + momentum * (col("plain") - col("last"))).alias("score"),
            col("score").alias("last"),
        )

    residual = F.abs(col("plain") - col("last"))
    initial_score = 0.5 + 0.5 * col("strength") * (
        network.size / max(network.total_strength, 1)
    )
    state = network.tags.withColumns({"score": initial_score, "last": initial_score})
    momentum, iteration, checkpoint = 1.0, 0, None
    while True:
        for _ in range(_STEPS_PER_JOB):
            state = update_scores(state, momentum)
            momentum = 1 / (1 - damping**2 * (momentum / 4 if iteration else 1 / 2))
            iteration += 1
        prev_checkpoint = checkpoint
        checkpoint = write_scratch(
            state,
            residual=F.max(residual),
            per_strength=F.max(residual / col("strength")),
            leverage=F.max(col("strength") / greatest("plain", lit(teleport))),
        )
        if prev_checkpoint:
            prev_checkpoint.discard()
        state, metrics = checkpoint.rows, checkpoint.measured
        # Both the absolute residual and the residual per unit of strength bound the error.
        if not checkpoint.count or tolerance * teleport >= min(
            metrics["residual"], metrics["per_strength"] * metrics["leverage"]
        ):
            score = col("plain") / max(network.size, 1)
            return state.select("tag", "strength", score.alias("score"))


def tag_hops(network: Network) -> DataFrame:
    """Return each tag's hop distance from the highest-degree tag, and the next hop towards it."""
    hub = network.tags.orderBy(desc("degree"), "tag").limit(1)
    start = hub.select(
        "tag", lit(0).alias("hops"), lit(None).cast("string").alias("via_tag")
    )

    def expand_frontier(level: ScratchTable) -> DataFrame:
        reached = (
            network.send(level.rows).groupBy("other", col("hops") + 1).agg(F.min("tag"))
        )
        return reached.toDF(*start.columns)

    paths = read_scratch_tables(
        breadth_first_search(start, expand_frontier, ["tag"], undirected=True)
    )
    return network.tags.select("tag").join(paths, "tag", "left")


def tag_triangles(network: Network) -> DataFrame:
    """Compute each tag's triangle count and local clustering coefficient.

    Each edge is oriented from its lower-degree endpoint to the other. This caps the out-degree at
    sqrt(2 * edges), even for hubs, and every triangle is found exactly once by intersecting the
    outgoing adjacency lists of an edge's two endpoints.
    """
    endpoint = struct("degree", "tag")
    adjacency = materialize(
        network.send(network.tags)
        .groupBy(least("tag", "other"), greatest("tag", "other"))
        .agg(
            F.min(endpoint)["tag"].alias("tag"), F.max(endpoint)["tag"].alias("higher")
        )
        .groupBy("tag")
        .agg(collect_list("higher").alias("above"))
    )
    oriented_edges = adjacency.select(
        col("tag").alias("other"),
        col("above").alias("above_other"),
        explode("above").alias("tag"),
    )
    triangles = network.attach(oriented_edges, adjacency).select(
        "tag", "other", explode(array_intersect("above", "above_other")).alias("third")
    )
    vertices = triangles.select(explode(array("tag", "other", "third")).alias("tag"))
    counts = network.tags.join(vertices.groupBy("tag").count(), "tag", "left")
    triangle_count = coalesce("count", lit(0))
    degree = col("degree")
    clustering = try_divide(2 * triangle_count, degree * (degree - 1))
    return counts.select(
        "tag",
        "degree",
        triangle_count.alias("triangles"),
        clustering.alias("clustering"),
    )
