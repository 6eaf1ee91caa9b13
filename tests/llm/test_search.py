"""Tests for nearest-neighbour search with multi-index hashing against brute-force references."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tagflow.llm import queries
from tagflow.llm.cell_index import CellIndex
from tagflow.llm.hamming_search import find_nearest_codes, sign_code
from tagflow.llm.multi_index import MultiIndex, TilingConfig
from tagflow.llm.vector_search import find_nearest_vectors
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.rows import collect_sorted_tuples

CODES = "vec_id long, code binary"
VECTORS = "vec_id long, embedding array<float>"


def make_clustered_codes(num_rows, num_bytes):
    rng = np.random.default_rng(num_bytes)
    centroids = rng.integers(2, size=(12, 8 * num_bytes))[
        rng.integers(12, size=num_rows)
    ]
    codes = np.packbits(centroids ^ (rng.random(centroids.shape) < 0.12), axis=1)
    codes[::3] = codes[0]
    return codes


def hamming_distances(code, codes):
    return np.unpackbits(codes ^ code, axis=1).sum(axis=1)


def validate_and_compute_recall(result_df, ids, matrix, k):
    """Validate scores and rank order, then return recall@k and the number of queries with results."""
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    results_by_query = {}
    for query_id, rank, match_id, score in sorted(collect_sorted_tuples(result_df)):
        assert score == pytest.approx(
            matrix[index_by_id[query_id]] @ matrix[index_by_id[match_id]], rel=1e-12
        )
        results_by_query.setdefault(query_id, []).append((-score, match_id))
        assert rank == len(results_by_query[query_id]) and match_id != query_id
    hits = []
    for query_id, top_k in results_by_query.items():
        assert top_k == sorted(set(top_k)) and len(top_k) == k
        kth_score = np.sort(
            np.delete(matrix @ matrix[index_by_id[query_id]], index_by_id[query_id])
        )[-k]
        hits += [-score >= kth_score - 1e-9 for score, _ in top_k]
    return np.mean(hits), len(results_by_query)


@pytest.mark.parametrize("size", [1, 8, 13])
def test_radius_and_knn_search_match_brute_force(size):
    codes = make_clustered_codes(900, size)
    index = MultiIndex(codes)
    for code, keys in zip(codes[:20], index.keys(codes[:20])):
        exact_distances = hamming_distances(code, codes)
        for radius in (0, 1, 2 * size, 4 * size, 999):
            assert (
                index.within(code, keys, radius)
                == np.flatnonzero(exact_distances <= radius)
            ).all()
        for k in (1, 10, 2_000):
            rows, distances = index.nearest(code, keys, k)
            assert (rows == np.argsort(exact_distances, kind="stable")[:k]).all()
            assert (distances == exact_distances[rows]).all()


@pytest.fixture
def passes(monkeypatch):
    """Record the index and query count of each call to CellIndex.search."""
    original_search, calls = CellIndex.search, []

    def search_spy(index, queries_df, *args):
        calls.append((index, queries_df.count()))
        return original_search(index, queries_df, *args)

    monkeypatch.setattr(CellIndex, "search", search_spy)
    return calls


def test_top_k_is_exact_across_shards_with_many_duplicates(spark, passes):
    codes = make_clustered_codes(600, 8)
    items_df = make_df(spark, enumerate(map(bytes, codes)), CODES)
    expected = []
    for query_id in range(0, 600, 50):
        exact_distances = hamming_distances(codes[query_id], codes)
        top_k = [
            row for row in np.argsort(exact_distances, kind="stable") if row != query_id
        ][:7]
        expected += [
            (query_id, rank, row, exact_distances[row])
            for rank, row in enumerate(top_k, 1)
        ]
    result_df = find_nearest_codes(
        items_df, items_df.filter("vec_id % 50 = 0"), 7, tiling=TilingConfig(200, 5)
    )
    assert sorted(collect_sorted_tuples(result_df)) == expected
    (index, first_query_count), (_, last_query_count) = passes[0], passes[-1]
    assert index.postings.count() == (400 + 8) * index.layout.tables
    assert (
        first_query_count == 12 and last_query_count <= 8
    ), "the copies are covered by the first pass"


def test_top_k_handles_edge_case_rows(spark):
    rows = [
        (1, b"\x00"),
        (1, b"\xff"),
        *[(2, b"\x03")] * 2,
        (3, None),
        (4, b""),
        (None, b"a"),
    ]
    items_df = with_conflicting_columns(
        make_df(spark, rows, CODES), "id tile shard distance rank"
    )
    assert collect_sorted_tuples(find_nearest_codes(items_df, items_df)) == [
        (1, 1, 2, 2),
        (2, 1, 1, 2),
    ]
    assert find_nearest_codes(items_df.limit(0), items_df).isEmpty()
    assert find_nearest_codes(items_df, items_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="same length"):
        find_nearest_codes(items_df, make_df(spark, [(9, b"ab")], CODES))


def test_sign_code_packs_most_significant_bit_first(spark):
    vectors_df = make_df(
        spark, [(1, [1, -1, 0, 2, None, 0, 0, 0, 3]), (2, []), (3, None)], VECTORS
    )
    packed_df = vectors_df.select("vec_id", sign_code(col("embedding")))
    assert collect_sorted_tuples(packed_df) == [(1, b"\x90\x80"), (2, None), (3, None)]


def test_sample_top_k_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        embeddings_df = queries.read_table(spark, sample_dir, "embeddings")
        conn.register("embeddings", embeddings_df.toArrow())
        expected = pa.table(conn.sql(queries.HAMMING_NEIGHBOURS_SQL))
    assert_same_rows(queries.hamming_neighbours(spark, sample_dir), expected)


def test_sample_recall_meets_threshold(spark, sample_dir):
    embeddings_df = queries.read_table(spark, sample_dir, "embeddings")
    ids, vectors = zip(*collect_sorted_tuples(embeddings_df, "vec_id", "embedding"))
    result_df = queries.embedding_neighbours(spark, sample_dir)
    recall, query_count = validate_and_compute_recall(
        result_df, ids, np.array(vectors), 20
    )
    assert recall >= 0.9 and query_count == sum(vec_id % 20 == 0 for vec_id in ids)


@pytest.mark.parametrize("shape", ["clusters", "uneven lengths"])
def test_recall_is_robust_to_data_distribution_and_sharding(spark, shape):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(2_000, 24))
    if shape == "clusters":
        matrix[40:] += 6 * rng.normal(size=(10, 24))[rng.integers(10, size=1_960)]
        matrix[99::3] = matrix[99]
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    else:
        matrix = (matrix + 1) * rng.lognormal(size=(2_000, 1))
    matrix = matrix.astype(np.float32).astype(float)
    items_df = make_df(spark, enumerate(matrix.tolist()), VECTORS)
    queries_df = items_df.filter("vec_id % 20 = 0")
    result_df = find_nearest_vectors(items_df, queries_df)
    recall, query_count = validate_and_compute_recall(
        result_df, range(2_000), matrix, 20
    )
    assert recall >= 0.9 and query_count == 100
    assert_same_rows(
        find_nearest_vectors(items_df, queries_df, tiling=TilingConfig(700, 60)),
        result_df,
    )


def test_small_radius_uses_cell_index_without_changing_results(spark, passes):
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(60, 24)).repeat(5, axis=0) + rng.normal(size=(300, 24)) / 100
    )
    matrix = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)
    items_df = make_df(spark, enumerate(matrix.tolist()), VECTORS)
    queries_df = items_df.filter("vec_id % 10 = 0")
    result_df = find_nearest_vectors(
        items_df, queries_df, 4, bits=24, tiling=TilingConfig(30, 30)
    )
    recall, query_count = validate_and_compute_recall(
        result_df, range(300), matrix.astype(float), 4
    )
    assert passes and recall >= 0.9 and query_count == 30
    assert_same_rows(result_df, find_nearest_vectors(items_df, queries_df, 4, bits=24))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [(1, [1, 0]), (2, [-2, 0]), (3, [-2, 0]), (3, [-2, 0]), (None, [1, 1])]
    items_df = make_df(spark, [*rows, *enumerate(invalid_vectors, 10)], VECTORS)
    items_df = with_conflicting_columns(items_df, "id vector code score")
    result_df = find_nearest_vectors(items_df, items_df.filter("vec_id <> 3"))
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 2, -2),
        (1, 2, 3, -2),
        (2, 1, 3, 4),
        (2, 2, 1, -2),
    ]
    for inputs in (
        (items_df.limit(0), items_df),
        (items_df, items_df.limit(0)),
        [items_df.filter("vec_id = 1")] * 2,
    ):
        empty_df = find_nearest_vectors(*inputs)
        assert empty_df.isEmpty() and empty_df.dtypes == result_df.dtypes


def test_rejects_mismatched_vector_dimensions(spark):
    mixed_df = make_df(spark, [(1, [1, 0]), (2, [0, 1]), (3, [1, 1, 1])], VECTORS)
    for inputs in (mixed_df, mixed_df.filter("vec_id = 1")), (
        mixed_df.filter("vec_id < 3"),
        mixed_df,
    ):
        with pytest.raises(ValueError, match="same length"):
            find_nearest_vectors(*inputs)
