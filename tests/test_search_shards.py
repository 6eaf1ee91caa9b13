"""Test that a similarity search for all vectors shuffles each vector only a few times."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from tagflow.functions.matrices import pack_vectors, unit_rows
from tagflow.operators.vectors import index, search
from tagflow.operators.vectors.cells import Cells
from tests.rows import collect_sorted_tuples


def packed(spark, matrix, **columns):
    names = [f"{row:04}" for row in range(len(matrix))]
    return spark.createDataFrame(
        pa.table({"name": names, "vector": pack_vectors(matrix), **columns})
    )


def test_query_is_shuffled_once_per_shard_not_per_cell(spark, monkeypatch):
    rng = np.random.default_rng(0)
    centroids = unit_rows(np.eye(16)[np.arange(24) % 4] + rng.normal(0, 0.05, (24, 16)))
    cell_ids = np.arange(240, dtype=np.int32) % 24
    matrix = (centroids[cell_ids] + rng.normal(0, 0.05, (240, 16))).astype(np.float32)
    vectors_df = packed(spark, matrix, cell=cell_ids)
    query_counts = []
    vector_index = index.VectorIndex(
        vectors_df, Cells.flat(centroids), np.full(24, 10), np.arange(1, 25) / 6
    )

    def match_cells_spy(queries_df, *args, **kwargs):
        query_counts.append(
            (queries_df.count(), queries_df.select("cell").distinct().count())
        )
        return search.match_cells(queries_df, *args, **kwargs)

    monkeypatch.setattr(index, "match_cells", match_cells_spy)
    monkeypatch.setattr(index, "_SHALLOW", 6)
    monkeypatch.setattr(index, "MAX_BLOCK_ROWS", 120)
    monkeypatch.setattr(search, "_SHELF_BYTES", 1)
    results_df = vector_index.search(
        vectors_df.drop("cell").withColumn("query", col("name")), 1, recall=1
    )
    unit_vectors = unit_rows(matrix.astype(float))
    nearest_indices = (
        (unit_vectors @ unit_vectors.T - 2 * np.eye(240)).round(6).argmax(axis=1)
    )
    expected = [
        (f"{row:04}", f"{neighbour:04}")
        for row, neighbour in enumerate(nearest_indices)
    ]
    assert collect_sorted_tuples(results_df, "query", "similar_name") == expected
    assert query_counts == [(240, 4)]


def test_only_vectors_over_duplicate_limit_are_ranked(spark, monkeypatch):
    top_per_group = index.top_per_group
    ranked_dfs = []
    monkeypatch.setattr(
        index,
        "top_per_group",
        lambda df, *args: ranked_dfs.append(df) or top_per_group(df, *args),
    )
    vectors_df = packed(spark, np.eye(4, dtype=np.float32)[[0, 0, 1, 0, 1, 2, 0]])
    for limit, shuffled_count in ((1, 4), (0, 7)):
        monkeypatch.setattr(index, "_MAX_CROWDS", limit)
        retained_names = collect_sorted_tuples(
            index._limit_duplicates(vectors_df, 2), "name"
        )
        assert retained_names == [(f"{row:04}",) for row in (0, 1, 2, 4, 5)]
        assert ranked_dfs.pop().count() == shuffled_count
