"""Tests that betweenness is exact across tag blocks, which exchange one row for all their edges."""

from itertools import combinations

import numpy as np

from tagflow.operators.network import betweenness
from tagflow.operators.network.graph import Network
from tests import test_network as dense_graphs


def test_bfs_levels_are_stored_per_block_not_per_tag(spark, monkeypatch):
    edges = [
        (f"{n}{a}", f"{n}{b}", 9) for n in range(12) for a, b in combinations("abc", 2)
    ]
    edges += [(f"hub{n % 3}", f"{n}a", 1) for n in range(12)] + [("x", "y", 1)]
    edges += [("", f"{n}{member}", 1) for n in range(12) for member in "ab"]
    original_write = betweenness.write_scratch
    scratch_outputs = []

    def write_and_record(df):
        scratch_outputs.append(original_write(df))
        return scratch_outputs[-1]

    monkeypatch.setattr(betweenness, "write_scratch", write_and_record)
    monkeypatch.setattr(betweenness, "TAGS_PER_BLOCK", 11)
    result_df = betweenness.bridge_tags(
        Network.of(dense_graphs.make_pairs_df(spark, edges))
    )
    names, weights = dense_graphs.to_adjacency_matrix(edges)
    expected = dense_graphs.betweenness(weights)
    np.testing.assert_allclose(
        dense_graphs.collect_ordered_values(result_df, names, "betweenness"),
        expected,
        1e-12,
    )
    assert max(level.count for level in scratch_outputs[:-1]) <= 4 * 4 < len(names)
