"""Tests for generating, merging, searching and clustering embeddings."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, explode, lit, when

from tagflow.functions.matrices import rechunk_batches, unit_rows
from tagflow.operators.cleaning import artists_clean
from tagflow.operators.phrase_search import bio_vector_search
from tagflow.operators.vectors import clusters, search
from tagflow.operators.vectors.embedding import embed_biographies, hashed_words
from tagflow.operators.vectors.fingerprint import PROBES
from tagflow.operators.vectors.index import VectorIndex
from tagflow.operators.vectors.packed import usable_vectors
from tagflow.plans.embeddings import bootstrap_embeddings, merge_embeddings
from tagflow.queries import vectors
from tagflow.schemas import ARTIST_EMBEDDINGS, SEARCH_REQUESTS
from tagflow.sources.tables import scan_table
from tests.comparison import assert_same_rows
from tests.rows import (
    day,
    collect_dicts,
    sighting,
    table,
    collect_sorted_tuples,
    write_tables,
)


def make_clean_artists(spark, **bios):
    return artists_clean(
        table(spark, [sighting(n, bio_summary=bio) for n, bio in bios.items()])
    )


def stored_rows(matrix):
    return [
        {"artist_name": f"{n:04}", "bio_embedding": list(row)}
        for n, row in enumerate(matrix)
    ]


def make_blobs(num_rows, centres, spread):
    rng = np.random.default_rng(0)
    means = rng.normal(size=(centres, 768))[rng.integers(centres, size=num_rows)]
    return (means + rng.normal(scale=spread, size=(num_rows, 768))).astype(np.float32)


def validate_and_compute_recall(matches_df, matrix):
    """Validate scores, ranks and uniqueness, then return recall@10 and the query count."""
    similarities = unit_rows(matrix.astype(float)) @ unit_rows(matrix.astype(float)).T
    np.fill_diagonal(similarities, -2)
    matches_by_query, hits = {}, []
    for query, rank, name, score in sorted(collect_sorted_tuples(matches_df)):
        assert score == pytest.approx(similarities[int(query), int(name)])
        matches_by_query.setdefault(query, []).append((-round(score, 6), name))
        assert rank == len(matches_by_query[query])
        hits.append(score >= np.sort(similarities[int(query)])[-10] - 1e-6)
    assert all(
        len(set(top_k)) == 10 and top_k == sorted(top_k)
        for top_k in matches_by_query.values()
    )
    return np.mean(hits), len(matches_by_query)


def test_rechunking_preserves_rows_and_order():
    batches = [
        pa.record_batch({"n": pa.array(n, pa.int8())}) for n in ([1], [], [2, 3, 4, 5])
    ]
    assert [chunk["n"].to_pylist() for chunk in rechunk_batches(batches, 2)] == [
        [1, 2],
        [3, 4],
        [5],
    ]


def test_default_encoder_reflects_content_in_any_script(spark):
    texts = [
        "slow dark drums",
        "Slow dark drums, live",
        "fast brass",
        "静かな歌",
        "\t",
        "…",
        "…",
    ]
    clean_df = make_clean_artists(
        spark, **{str(i): text for i, text in enumerate(texts)}
    )
    rows = collect_sorted_tuples(
        embed_biographies(clean_df), "artist_name", "bio_embedding"
    )
    matrix = np.array([vector for _, vector in rows])
    assert matrix.shape == (7, 768) and np.allclose(np.linalg.norm(matrix, axis=1), 1)
    assert matrix[0] @ matrix[1] > 0.8 > 0.2 > matrix[0] @ matrix[2]
    assert (matrix[5] == matrix[6]).all()


def test_only_new_and_changed_biographies_are_encoded(spark, warehouse):
    encoded_count = spark.sparkContext.accumulator(0)
    embeddings_table = warehouse.embeddings

    def counting_encoder(texts):
        encoded_count.add(len(texts))
        return hashed_words(texts)

    before_df = make_clean_artists(spark, same="a", changed="b", emptied="c", blank=" ")
    after_df = make_clean_artists(spark, same="a", changed="B", emptied="", new="d")
    assert [
        bootstrap_embeddings(embeddings_table, before_df, day(1), counting_encoder)
        for _ in "12"
    ] == [3, 0]
    assert [
        merge_embeddings(embeddings_table, after_df, day(2), counting_encoder)
        for _ in "12"
    ] == [2, 0]
    assert encoded_count.value == 5 + 4 * len(PROBES)
    assert collect_sorted_tuples(
        embeddings_table.read(), "artist_name", "embedded_at"
    ) == [
        ("changed", day(2)),
        ("emptied", day(1)),
        ("new", day(2)),
        ("same", day(1)),
    ]
    with pytest.raises(Exception, match="must return 768 finite values"):
        merge_embeddings(
            embeddings_table,
            before_df,
            day(3),
            lambda texts: np.ones((len(texts), 767)),
        )
    assert embeddings_table.read().agg(F.max("embedded_at")).toArrow()[0][
        0
    ].as_py() == day(2)


def test_phrase_search_uses_custom_encoder(spark):
    def encode_by_length(texts):
        return np.eye(768)[[len(text) for text in texts]]

    phrases = [{"request_id": 7, "phrase": "xyz"}, {"request_id": 8, "phrase": " "}]
    requests_df = table(spark, phrases, SEARCH_REQUESTS)
    clean_df = make_clean_artists(spark, a="ab", b="abc")
    assert collect_sorted_tuples(
        bio_vector_search(clean_df, requests_df, encode_by_length)
    ) == [(7, 1, "b", 1)]


def test_phrase_without_shared_words_returns_no_matches(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        artists_raw=[
            sighting(name, bio_summary=f"loud {name}") for name in ("brass", "drums")
        ],
        search_requests=[
            {"request_id": 1, "phrase": "drums"},
            {"request_id": 2, "phrase": "harp"},
        ],
    )
    matches_df = vectors.bio_vector_search(spark, data_dir)
    assert collect_sorted_tuples(matches_df, "request_id", "artist_name") == [
        (1, "drums")
    ]


def test_blocked_search_matches_broadcast_search(spark, odd_dir):
    candidates_df = usable_vectors(scan_table(spark, odd_dir, "artist_embeddings"))
    queries_df = candidates_df.withColumn("query", col("name"))
    expected = search.nearest(queries_df, candidates_df, 10).toArrow()
    assert_same_rows(
        search.nearest(queries_df, candidates_df, 10, max_broadcast=0), expected
    )
    cell_cols = {"cell": lit(0), "queries": lit(100), "candidates": lit(100)}
    block_matches_df = search.match_cells(
        queries_df.withColumns(cell_cols), candidates_df.withColumns(cell_cols), 10, 15
    )
    assert_same_rows(search.rank_matches(block_matches_df, 10), expected)


@pytest.mark.parametrize("spread", [1.0, 50.0])
def test_index_probes_more_cells_for_unclustered_vectors(spark, tmp_path, spread):
    matrix = make_blobs(900, centres=30, spread=spread)
    packed_df = usable_vectors(table(spark, stored_rows(matrix), ARTIST_EMBEDDINGS))
    VectorIndex.build(packed_df, str(tmp_path / "index"), cells=20)
    index = VectorIndex.open(spark, str(tmp_path / "index"))
    assert (index.depth_for(0.95, 10) < 10) == (spread == 1.0)
    matches_df = index.search(packed_df.withColumn("query", col("name")), 10, 0.95)
    recall, query_count = validate_and_compute_recall(matches_df, matrix)
    assert recall >= 0.9 and query_count == 900


def test_index_with_two_levels_of_cells(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tagflow.operators.vectors.cells.MAX_FLAT_CELLS", 20)
    monkeypatch.setattr("tagflow.operators.vectors.index._SHALLOW", 99)
    matrix = make_blobs(900, centres=30, spread=1.0)
    packed_df = usable_vectors(table(spark, stored_rows(matrix), ARTIST_EMBEDDINGS))
    index = VectorIndex.build(packed_df, str(tmp_path / "index"), cells=60)
    assert (
        len(index.cells.fine) > 1 and index.depth_for(0.95, 10) < len(index.cells) / 2
    )
    matches_df = index.search(packed_df.withColumn("query", col("name")), 10, 0.95)
    recall, query_count = validate_and_compute_recall(matches_df, matrix)
    assert recall >= 0.9 and query_count == 900


def test_excluded_pairs_are_filtered_before_top_k_in_every_block(spark):
    matrix = make_blobs(60, centres=3, spread=1.0)
    packed_df = usable_vectors(table(spark, stored_rows(matrix), ARTIST_EMBEDDINGS))
    candidates_df = packed_df.withColumns(
        {"cell": lit(0), "queries": lit(1), "candidates": lit(60)}
    )
    query_df = candidates_df.filter("name = '0000'").withColumn("query", lit("q"))
    excluded_df = candidates_df.filter("name < '0058'").select(
        lit("q").alias("query"), "name", "cell"
    )
    matches_df = search.match_cells(
        query_df, candidates_df, 1, block_rows=10, excluded=excluded_df
    )
    assert collect_sorted_tuples(matches_df, "similar_name") == [("0058",), ("0059",)]


def test_index_reprobes_only_queries_with_all_nearby_candidates_excluded(
    spark, tmp_path, monkeypatch
):
    matrix = make_blobs(400, centres=8, spread=0.1)
    packed_df = usable_vectors(table(spark, stored_rows(matrix), ARTIST_EMBEDDINGS))
    index = VectorIndex.build(packed_df, str(tmp_path), cells=8)
    original_probe = VectorIndex._probe
    query_counts = []

    def probe_spy(index, queries, count, depth, excluded):
        query_counts.append(queries.count())
        return original_probe(index, queries, count, depth, excluded)

    monkeypatch.setattr(VectorIndex, "_probe", probe_spy)
    ranked_names = [f"{row:04d}" for row in np.argsort(-unit_rows(matrix) @ matrix[0])]
    queries_df = packed_df.filter("name = '0000'").withColumn(
        "query", explode(lit(["few", "most"]))
    )
    allowed = when(col("query") == "few", lit(ranked_names[3:])).otherwise(
        lit(ranked_names[-1:])
    )
    excluded_df = queries_df.select(
        "query", explode(array_except(lit(ranked_names), allowed)).alias("name")
    )
    matches_df = index.nearest_allowed(queries_df, excluded_df, recall=0.99)
    assert collect_sorted_tuples(matches_df, "query", "similar_name") == [
        ("few", ranked_names[3]),
        ("most", ranked_names[-1]),
    ]
    assert query_counts[0] == 2 and set(query_counts[1:]) == {1}


def test_indexed_search_approximates_exact_search(spark, sample_dir):
    exact = collect_dicts(vectors.similar_artists(spark, sample_dir))
    approximate = collect_dicts(vectors.similar_artists_indexed(spark, sample_dir))
    cutoff_scores = {
        row["request_id"]: row["score"] for row in exact if row["rank"] == 10
    }
    assert len(approximate) == len(exact)
    assert (
        np.mean(
            [
                row["score"] >= cutoff_scores[row["request_id"]] - 1e-6
                for row in approximate
            ]
        )
        >= 0.9
    )


def test_neighbour_recall_when_a_third_of_vectors_are_duplicates(spark, tmp_path):
    matrix = make_blobs(2_400, centres=40, spread=1.5)
    matrix[::3] = matrix[0]
    data_dir = write_tables(tmp_path, artist_embeddings=stored_rows(matrix))
    recall, query_count = validate_and_compute_recall(
        vectors.artist_neighbours(spark, data_dir), matrix
    )
    assert recall >= 0.85 and query_count == 2_400


@pytest.mark.parametrize("count", [0, 1, 3])
def test_small_inputs_yield_all_neighbour_pairs_and_singleton_clusters(
    spark, tmp_path, count
):
    data_dir = write_tables(
        tmp_path, artist_embeddings=stored_rows(np.eye(768)[:count])
    )
    assert vectors.artist_neighbours(spark, data_dir).count() == count * (count - 1)
    assignments = collect_sorted_tuples(
        vectors.artist_clusters(spark, data_dir), "cluster_no", "distance"
    )
    assert assignments == [(cluster_no, 0.0) for cluster_no in range(count)]


def test_clusters_are_converged_compact_and_deterministic(spark):
    matrix = make_blobs(1_500, centres=12, spread=0.7)
    matrix[::3] = 2 * matrix[0]
    embeddings_df = table(spark, stored_rows(matrix), ARTIST_EMBEDDINGS)
    assignments_df = clusters.artist_clusters(embeddings_df)
    _, labels, distances = map(np.array, zip(*collect_sorted_tuples(assignments_df)))
    unit_vectors = unit_rows(matrix.astype(float))
    centroids = np.array(
        [unit_vectors[labels == cluster_no].mean(axis=0) for cluster_no in range(12)]
    )
    centroid_distances = np.linalg.norm(unit_vectors[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        distances, centroid_distances[np.arange(1_500), labels], atol=1e-9
    )
    assert np.mean(centroid_distances.argmin(axis=1) == labels) >= 0.98
    expected_inertia = 1_000 * 0.7**2 / (1 + 0.7**2)
    assert (distances**2).sum() < 1.15 * expected_inertia
    assert_same_rows(
        clusters.artist_clusters(embeddings_df.repartition(5)), assignments_df
    )


def test_small_duplicate_groups_get_own_clusters_in_skewed_data(spark):
    dominant_cluster = np.eye(768)[0] + np.random.default_rng(0).normal(
        0, 0.02 / 768**0.5, (8_000, 768)
    )
    matrix = np.vstack([dominant_cluster, np.repeat(np.eye(768)[1:12], 100, axis=0)])
    assignments_df = clusters.artist_clusters(
        table(spark, stored_rows(matrix), ARTIST_EMBEDDINGS)
    )
    assert (
        np.square(collect_sorted_tuples(assignments_df, "distance")).sum()
        < 1.25 * 8_000 * 0.02**2
    )


def test_no_empty_clusters_with_twelve_imbalanced_directions(spark):
    scaled_vectors = np.eye(768)[np.arange(6_000) % 4] * np.arange(1, 6_001)[:, None]
    matrix = np.vstack([scaled_vectors, np.eye(768)[4:12]])
    assignments_df = clusters.artist_clusters(
        table(spark, stored_rows(matrix), ARTIST_EMBEDDINGS)
    )
    assert set(collect_sorted_tuples(assignments_df, "cluster_no", "distance")) == {
        (cluster_no, 0) for cluster_no in range(12)
    }


def test_tag_fit_score_across_multiple_salts_and_chunks(spark, monkeypatch):
    monkeypatch.setattr(clusters, "_MEMBERS_PER_SALT", 20)
    monkeypatch.setattr(clusters, "CHUNK_ROWS", 7)
    unit_vectors = unit_rows(make_blobs(90, centres=2, spread=1.0).astype(float))
    log = [sighting(f"{i:04}", tags=["all", f"own {i}"]) for i in range(90)]
    embeddings_df = table(spark, stored_rows(unit_vectors), ARTIST_EMBEDDINGS)
    scores = collect_sorted_tuples(
        clusters.tag_fit_scores(embeddings_df, artists_clean(table(spark, log)))
    )
    expected = (unit_vectors * unit_rows(unit_vectors.sum(axis=0) - unit_vectors)).sum(
        axis=1
    )
    assert scores == [
        (f"{n:04}", "all", 90, pytest.approx(fit)) for n, fit in enumerate(expected)
    ]


def test_tag_fit_score_is_null_when_other_vectors_sum_to_zero(spark):
    target_vector, other_vector = make_blobs(2, centres=2, spread=1.0)
    embeddings_df = table(
        spark,
        stored_rows([target_vector, other_vector, -other_vector]),
        ARTIST_EMBEDDINGS,
    )
    clean_df = artists_clean(table(spark, [sighting(f"{i:04}") for i in range(3)]))
    null_fit_df = clusters.tag_fit_scores(embeddings_df, clean_df).filter("fit IS NULL")
    assert collect_sorted_tuples(null_fit_df, "artist_name", "members") == [("0000", 3)]
