"""Tests for partitioning edges into blocks of related tags to limit replication of tag values."""

from itertools import combinations

import pyarrow as pa
import pytest

from tagflow.operators.learning import tag_map
from tagflow.operators.network import graph
from tests.rows import collect_sorted_tuples
from tests.test_network import make_pairs_df


def test_blocks_colocate_related_tags_and_both_edge_directions(spark, monkeypatch):
    monkeypatch.setattr(graph, "TAGS_PER_BLOCK", 20)
    edges = [
        (f"{a}{n}", f"{b}{n}", 5) for n in range(20) for a, b in combinations("abcd", 2)
    ]
    edges += [("hub", f"{member}{n}", 1) for n in range(20) for member in "abcd"]
    adjacency_df = graph.Network.of(make_pairs_df(spark, edges)).link_lists()
    rows = collect_sorted_tuples(adjacency_df, "block", "tag", "others", "weights")
    block_edges = [
        (block, tag, *edge) for block, tag, *arrays in rows for edge in zip(*arrays)
    ]
    assert sorted(edge[1:] for edge in block_edges) == sorted(
        edges + [(b, a, w) for a, b, w in edges]
    )
    assert set(block_edges) == {
        (block, b, a, weight) for block, a, b, weight in block_edges
    }
    assert len({row[0] for row in rows}) >= 4 and len(rows) < 1.25 * 81


def test_sum_attraction_aggregates_block_using_one_position_per_tag():
    positions = pa.table(
        {"tag": ["c", "b", "a"], "x": [0.0, 3.0, 0.0], "y": [1.0, 4.0, 0.0]}
    )
    neighbors = [["b", "c"], ["a"], ["a"]]
    weights = [[6.0, 4.0], [6.0], [4.0]]
    adjacency = pa.table(
        {"tag": ["a", "b", "c"], "others": neighbors, "weights": weights}
    )
    attraction = [
        tuple(row.values())
        for row in tag_map._sum_attraction(positions, adjacency).to_pylist()
    ]
    assert attraction == [("a", pytest.approx(3), 3, 6), ("b", 1, 0, 0), ("c", 2, 0, 0)]
