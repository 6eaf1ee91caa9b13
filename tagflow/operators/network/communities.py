"""Community detection: group tags into genre families by maximising modularity.

Groups are merged level by level as in the Louvain method, but in parallel rather than sequentially.
A refinement phase then moves individual tags if the modularity gain is large enough. Ties are broken
by hash and all sums are integers, so the result does not depend on partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tagflow.operators.network.components import connected_components
from tagflow.operators.network.graph import Network
from tagflow.operators.skew import salted_join, auto_salted_join
from tagflow.sources.scratch import ScratchTable, materialize, write_scratch

# Merging and refinement stop once the candidates' total modularity gain is below these thresholds.
_MIN_MERGE_GAIN = 0.005
_MIN_MOVE_GAIN = 0.01
_MAX_STALLED_SWEEPS = 3


def tag_communities(network: Network) -> DataFrame:
    """Assign each tag to a connected community, named after its lexicographically smallest tag."""
    members = _move_single_tags(network, _merge_groups(network))
    communities = members.groupBy("group").agg(
        F.min("tag").alias("community"), count("*").alias("community_tags")
    )
    result = salted_join(
        members, communities, ["group"], weight="community_tags", spread_by="tag"
    )
    return result.drop("group")


def _merge_groups(network: Network, level: int = 0, prev_gain: float = 0) -> DataFrame:
    """Return each `tag` with its `group`, after merging at this level and all coarser levels.

    A node merges into its best neighbour if that neighbour has the higher strength and is not
    itself moving. Each group is therefore a star, and so is connected.
    """
    singletons = network.tags.select(
        "tag", "strength", col("tag").alias("group"), col("strength").alias("mass")
    )

    def rank_key(mass_col: str, id_col: str) -> Column:
        return struct(
            col(mass_col).alias("mass"), xxhash64(id_col, lit(level)).alias("lot")
        )

    can_merge = (col("gain") > 0) & (
        rank_key("target_mass", "target") > rank_key("mass", "tag")
    )
    candidates = write_scratch(
        _best_moves(network, singletons, level).filter(can_merge), gain=F.sum("gain")
    )
    moves = candidates.rows.select("tag", "target")
    moving_nodes = moves.select(col("tag").alias("target"))
    accepted = auto_salted_join(
        moves, moving_nodes, ["target"], spread_by="tag", how="left_anti"
    )
    groups = materialize(
        network.tags.join(accepted, "tag", "left").select(
            "tag", coalesce("target", "tag").alias("group")
        )
    )
    # Early merges gain little in a dense network, so continue while a small gain is increasing.
    gain = candidates.measured["gain"]
    if not candidates.count or gain < min(_MIN_MERGE_GAIN, prev_gain):
        return groups

    # Every edge appears twice, including within a group, so halving the sum restores its weight.
    group_edges = network.between(groups)
    edges = group_edges.groupBy(
        least("group", "other_group"), greatest("group", "other_group")
    )
    coarse_network = Network.of(edges.agg(shiftright(F.sum("weight"), 1)))
    merged = _merge_groups(coarse_network, level + 1, gain).toDF("group", "merged")
    regrouped = auto_salted_join(groups, merged, ["group"], spread_by="tag")
    return materialize(regrouped.select("tag", col("merged").alias("group")))


def _move_single_tags(network: Network, groups: DataFrame) -> DataFrame:
    """Refine early merges: each sweep moves about half of the tags that have a better group."""
    initial = best = sweep = _evaluate_grouping(network, groups, 0)
    iteration = stalled = 0
    while (
        sweep.measured["gain"] or 0
    ) >= _MIN_MOVE_GAIN and stalled < _MAX_STALLED_SWEEPS:
        iteration += 1
        should_move = (col("gain") > 0) & (xxhash64("tag", lit(iteration)) > 0)
        group = when(should_move, col("target")).otherwise(col("group"))
        sweep = _evaluate_grouping(
            network, sweep.rows.select("tag", group.alias("group")), iteration
        )
        if sweep.measured["modularity"] > best.measured["modularity"] + 1e-9:
            best, stalled = sweep, 0
        else:
            stalled += 1
    if best is initial:
        return groups

    # Moving a tag can disconnect its former group, so split groups into connected components.
    intra_edges = network.between(best.rows.select("tag", "group")).filter(
        "group = other_group"
    )
    edges = intra_edges.select("tag", "other").union(network.tags.select("tag", "tag"))
    return connected_components(edges).toDF("tag", "group")


def _evaluate_grouping(network: Network, groups: DataFrame, seed: int) -> ScratchTable:
    """Compute each tag's best move, the grouping's `modularity` and the total positive `gain`."""
    members = groups.join(network.tags, "tag")
    group_stats = members.groupBy("group").agg(
        F.sum("strength").alias("mass"), count("*").alias("tags")
    )
    joined = salted_join(
        members, group_stats, ["group"], weight="tags", spread_by="tag"
    )
    total = float(max(network.total_strength, 1))
    return write_scratch(
        _best_moves(
            network,
            materialize(joined.select("tag", "strength", "group", "mass")),
            seed,
        ),
        gain=F.sum(greatest("gain", lit(0.0))),
        modularity=F.sum(col("inside") - col("strength") * (col("mass") / total))
        / total,
    )


def _best_moves(network: Network, members: DataFrame, seed: int) -> DataFrame:
    """Find each member's best alternative group (`target`) and the modularity `gain` of moving.

    `members` has the columns `tag`, `strength`, `group` and `mass` (the group's total strength).
    """
    total = float(max(network.total_strength, 1))
    group_weights = (
        network.send(members.drop("strength"))
        .groupBy("other", "group", "mass")
        .agg(F.sum(when(col("tag") != col("other"), col("weight")).otherwise(0)))
        .toDF("tag", "other", "other_mass", "weight")
    )
    is_own_group = col("other") == col("group")
    move_score = col("weight") - col("strength") * (col("other_mass") / total)
    tiebreaker = xxhash64("other", lit(seed)).bitwiseXOR(xxhash64("group", lit(seed)))
    candidate = struct(move_score.alias("pull"), tiebreaker, "other", "other_mass")
    best_candidates = (
        network.attach(group_weights, members)
        .groupBy(*members.columns)
        .agg(
            F.sum(when(is_own_group, col("weight")).otherwise(0)).alias("inside"),
            F.max(when(~is_own_group, candidate)).alias("best"),
        )
    )
    stay_score = col("inside") - col("strength") * (
        (col("mass") - col("strength")) / total
    )
    return best_candidates.select(
        *members.columns,
        "inside",
        col("best.other").alias("target"),
        col("best.other_mass").alias("target_mass"),
        (2 * (col("best.pull") - stay_score) / total).alias("gain"),
    )
