"""Test graph algorithms against dense-matrix reference implementations."""

import random
from itertools import combinations

import numpy as np
import pytest

from tagflow.operators.cooccurrence import tag_co_occurrence
from tagflow.operators.network import centrality
from tagflow.operators.network.betweenness import bridge_tags, required_sample_size
from tagflow.operators.network.communities import tag_communities
from tagflow.operators.network.components import connected_components
from tagflow.operators.network.graph import Network
from tagflow.queries.common import read_tagged
from tagflow.schemas import LONG, STRING, columns
from tests.rows import table, collect_sorted_tuples

PAIRS_SCHEMA = columns(tag_a=STRING, tag_b=STRING, artist_count=LONG)

# A star graph with the empty tag as its hub, plus a triangle, a tail and a two-node component.
STAR_EDGES = [("", f"leaf{number}", 3 + number % 5) for number in range(30)]
STAR_EDGES += [
    ("leaf0", "leaf1", 900),
    ("leaf2", "tail", 3),
    ("tail", "tip", 3),
    ("x", "y", 7),
]


@pytest.fixture(scope="module")
def sample_edges(spark, sample_dir):
    return collect_sorted_tuples(
        tag_co_occurrence(read_tagged(spark, sample_dir)), *PAIRS_SCHEMA.names
    )


def make_pairs_df(spark, edges):
    return table(
        spark, [dict(zip(PAIRS_SCHEMA.names, edge)) for edge in edges], PAIRS_SCHEMA
    )


def to_adjacency_matrix(edges):
    names = sorted({tag for edge in edges for tag in edge[:2]})
    weights = np.zeros((len(names), len(names)))
    for a, b, weight in edges:
        weights[names.index(a), names.index(b)] = weight
    return names, weights + weights.T


def collect_ordered_values(df, names, column):
    values = dict(collect_sorted_tuples(df, "tag", column))
    assert sorted(values) == names
    return np.array([values[name] for name in names])


def shortest_paths(weights):
    """Return the hop distance and number of shortest paths for every pair of nodes."""
    hops = np.full(weights.shape, np.inf)
    path_counts = 0 * weights
    frontier = np.eye(len(weights))
    while frontier.any():
        hops[frontier > 0] = np.max(hops, where=np.isfinite(hops), initial=-1) + 1
        path_counts += frontier
        frontier = frontier @ (weights > 0) * np.isinf(hops)
    return hops, path_counts


def betweenness(weights):
    hops, path_counts = shortest_paths(weights)
    num_nodes, scores = len(weights), []
    for node in range(num_nodes):
        on_path = np.add.outer(hops[node], hops[node]) == hops
        on_path[node] = on_path[:, node] = False
        scores.append(
            (
                np.outer(path_counts[node], path_counts[node])
                / np.maximum(path_counts, 1)
            )[on_path].sum()
        )
    return np.array(scores) / ((num_nodes - 1) * (num_nodes - 2))


def modularity(weights, labels):
    strength = weights.sum(axis=0)
    total = weights.sum()
    return (weights - np.outer(strength, strength) / total)[
        labels[:, None] == labels
    ].sum() / total


def greedy_modularity(weights):
    """Return the modularity from greedily merging the community pair with the highest gain."""
    strength = weights.sum(axis=0)
    total = weights.sum()
    gains = (weights - np.outer(strength, strength) / total) / total
    while (pair_gains := np.triu(gains, 1)).max() > 0:
        target, source = np.unravel_index(pair_gains.argmax(), pair_gains.shape)
        gains[target] += gains[source]
        gains[:, target] += gains[:, source]
        gains[source] = gains[:, source] = 0
    return gains.trace()


def assert_connected_and_named(names, weights, labels):
    for label in set(labels):
        members = np.flatnonzero(labels == label)
        assert label == names[members[0]]
        assert np.isfinite(shortest_paths(weights[np.ix_(members, members)])[0]).all()


@pytest.mark.parametrize("salted", [False, True])
def test_pagerank_matches_exact_solution_within_tolerance(spark, sample_edges, salted):
    edges = STAR_EDGES if salted else sample_edges
    names, weights = to_adjacency_matrix(edges)
    coefficients = np.eye(len(names)) - 0.85 * weights / weights.sum(axis=0)
    exact = np.linalg.solve(coefficients, np.full(len(names), 0.15 / len(names)))
    network = Network.of(
        make_pairs_df(spark, edges), links_per_salt=8 if salted else 10_000
    )
    assert (network.hubs is not None) == salted
    scores = collect_ordered_values(centrality.tag_pagerank(network), names, "score")
    np.testing.assert_allclose(scores, exact, rtol=1e-3)


def test_triangle_counts_with_salted_hub(spark):
    triangles_df = centrality.tag_triangles(
        Network.of(make_pairs_df(spark, STAR_EDGES), links_per_salt=4)
    )
    assert collect_sorted_tuples(triangles_df.filter("triangles = 1"), "tag") == [
        ("",),
        ("leaf0",),
        ("leaf1",),
    ]


@pytest.mark.parametrize(("tolerance", "error"), [(0.05, 1e-12), (0.2, 0.05)])
def test_betweenness(spark, sample_edges, monkeypatch, tolerance, error):
    monkeypatch.setattr("tagflow.operators.network.betweenness._SOURCES_AT_ONCE", 150)
    names, weights = to_adjacency_matrix(sample_edges)
    exact = betweenness(weights)
    result_df = bridge_tags(Network.of(make_pairs_df(spark, sample_edges)), tolerance)
    estimates = collect_ordered_values(result_df, names, "betweenness")
    np.testing.assert_allclose(estimates, exact, atol=error)
    assert not estimates[exact == 0].any()


def test_required_sample_size_is_derived_from_error_bound():
    assert [
        required_sample_size(num_tags, 0.05, 0.01) for num_tags in (0, 900, 10**6)
    ] == [0, 900, 3_823]


def test_betweenness_is_zero_for_two_node_graph(spark):
    result_df = bridge_tags(Network.of(make_pairs_df(spark, [("a", "b", 3)])))
    assert collect_sorted_tuples(result_df) == [("a", 1, 0.0), ("b", 1, 0.0)]


def test_connected_components_contracts_long_paths_over_multiple_passes(spark):
    edges = [
        (f"{prefix}{n:03}", f"{prefix}{n + 1:03}")
        for prefix in "ab"
        for n in range(120)
    ]
    random.Random(0).shuffle(edges)
    labels = collect_sorted_tuples(
        connected_components(make_pairs_df(spark, edges).drop("artist_count"), 40)
    )
    assert len(labels) == 242
    assert (
        len({(node[0], label) for node, label in labels})
        == len({label for _, label in labels})
        == 2
    )


def test_communities_are_connected_deterministic_and_comparable_to_greedy_baseline(
    spark, sample_edges
):
    names, weights = to_adjacency_matrix(sample_edges)
    labels, rerun_labels = (
        collect_ordered_values(
            tag_communities(Network.of(make_pairs_df(spark, edges))), names, "community"
        )
        for edges in (sample_edges, sample_edges[::-1])
    )
    assert_connected_and_named(names, weights, labels)
    assert modularity(weights, labels) > greedy_modularity(weights) - 0.02
    assert (labels == rerun_labels).all()


def test_communities_recover_planted_partition_from_noise(spark):
    rng = random.Random(0)
    edges = [
        (f"{a:03}", f"{b:03}", 3)
        for a, b in combinations(range(90), 2)
        if rng.random() < (0.3 if a // 30 == b // 30 else 0.04)
    ]
    names, weights = to_adjacency_matrix(edges)
    labels = collect_ordered_values(
        tag_communities(Network.of(make_pairs_df(spark, edges))), names, "community"
    )
    assert_connected_and_named(names, weights, labels)
    assert modularity(weights, labels) > modularity(weights, np.arange(90) // 30) - 0.03


def test_large_cliques_form_communities_despite_small_initial_modularity_gain(spark):
    edges = [
        (f"{c}{a}", f"{c}{b}", 3) for c in "xy" for a, b in combinations(range(260), 2)
    ]
    communities_df = (
        tag_communities(Network.of(make_pairs_df(spark, edges))).drop("tag").distinct()
    )
    assert collect_sorted_tuples(communities_df) == [("x0", 260), ("y0", 260)]
