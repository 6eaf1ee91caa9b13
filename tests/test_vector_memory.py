"""Tests that vector jobs use bounded Python worker memory regardless of partition size."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, format_string, lit, substring

from tagflow.functions.matrices import pack_vectors, unpack_vectors
from tagflow.functions.worker_memory import BATCH_BYTES
from tagflow.operators.cleaning import artists_clean
from tagflow.operators.phrase_search import bio_vector_search
from tagflow.operators.vectors import search
from tagflow.operators.vectors.embedding import (
    embed_biographies,
    hashed_words,
    text_vectors,
)
from tagflow.operators.vectors.packed import usable_vectors
from tagflow.operators.vectors.provenance import vector_provenance
from tagflow.operators.vectors.sums import Terms, sum_vectors
from tagflow.plans.embeddings import bootstrap_embeddings
from tagflow.schemas import ARTIST_EMBEDDINGS, SEARCH_REQUESTS
from tests.rows import day, sighting, table, collect_sorted_tuples


def make_single_partition_vectors(spark, count):
    vector = lit(np.ones(768, np.float32).tobytes()).alias("vector")
    name = format_string("%04d", "id").alias("name")
    return spark.newSession().range(count, numPartitions=1).select(name, vector)


def count_python_operators(df, capsys):
    df.explain()
    return len(re.findall("MapInArrow|ArrowEvalPython", capsys.readouterr().out))


def test_unpacking_makes_no_intermediate_copies():
    matrix = np.arange(1_000 * 768, dtype=np.float32).reshape(1_000, 768)
    packed = pa.chunked_array(
        [
            pack_vectors(matrix)[:300],
            pack_vectors(matrix)[:0],
            pack_vectors(matrix)[300:],
        ]
    )
    tracemalloc.start()
    unpacked, (_, peak_bytes) = unpack_vectors(packed), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(unpacked, matrix) and peak_bytes < 1.1 * unpacked.nbytes


@pytest.fixture
def many_biographies(spark):
    return table(
        spark, [sighting(f"n{n}", bio_summary=f"act {n}") for n in range(1_500)]
    )


@pytest.fixture
def small_encoder():
    def encode(texts):
        if len(texts) > 1_024:
            raise MemoryError(f"{len(texts)} texts at once")
        return hashed_words(texts)

    return encode


def test_provenance_embeds_in_batches(many_biographies, small_encoder):
    embeddings_df = embed_biographies(artists_clean(many_biographies))
    provenance_df = vector_provenance(embeddings_df, many_biographies, small_encoder)
    assert collect_sorted_tuples(provenance_df.groupBy("verdict").count()) == [
        ("reproduced", 1_500)
    ]


def test_phrase_search_embeds_in_batches(spark, many_biographies, small_encoder):
    requests_df = table(
        spark, [{"request_id": 1, "phrase": "act 1499"}], SEARCH_REQUESTS
    )
    matches_df = bio_vector_search(
        artists_clean(many_biographies), requests_df, small_encoder
    )
    assert dict(collect_sorted_tuples(matches_df, "artist_name", "score"))[
        "n1499"
    ] == pytest.approx(1)


def test_tag_filtered_search_keeps_one_top_k_list_per_task(spark, monkeypatch):
    monkeypatch.setattr(search, "rank_matches", lambda matches, count: matches)
    vectors_df = make_single_partition_vectors(spark, 9_000)
    candidates_df = vectors_df.withColumn("tags", array(substring("name", 4, 1)))
    queries_df = candidates_df.filter("name = '8997'").withColumn("query", lit(1))
    matches_df = search.nearest(queries_df, candidates_df, 2)
    assert collect_sorted_tuples(matches_df, "similar_name") == [
        ("0007",),
        ("0017",),
        ("0027",),
    ]


def test_sum_vectors_receives_bounded_batches(spark):
    def key_by_max_batch_bytes(chunk):
        max_batch_bytes = max(batch.nbytes for batch in chunk.to_batches())
        return Terms.one_each(
            unpack_vectors(chunk["vector"]), np.full(chunk.num_rows, max_batch_bytes)
        )

    sums_df = sum_vectors(
        make_single_partition_vectors(spark, 5_000), key_by_max_batch_bytes, "bigint"
    )
    [(max_batch_bytes, member_count)] = collect_sorted_tuples(sums_df, "key", "members")
    assert member_count == 5_000 and max_batch_bytes < 1.1 * BATCH_BYTES


def test_bootstrap_embeds_in_batches(warehouse, many_biographies, small_encoder):
    clean_df = artists_clean(many_biographies)
    assert (
        bootstrap_embeddings(warehouse.embeddings, clean_df, day(1), small_encoder)
        == 1_500
    )


def test_phrase_search_embeds_each_text_once_in_one_python_operator(
    spark, many_biographies, capsys
):
    encoded_count = spark.sparkContext.accumulator(0)
    clean_df = artists_clean(many_biographies)

    def counting_encoder(texts):
        encoded_count.add(len(texts))
        return hashed_words(texts)

    requests_df = table(
        spark, [{"request_id": 1, "phrase": "act 1499"}], SEARCH_REQUESTS
    )
    matches_df = bio_vector_search(clean_df, requests_df, counting_encoder)
    assert count_python_operators(matches_df, capsys) == 1
    assert (len(matches_df.collect()), encoded_count.value) == (10, 1_501)


def test_packing_does_not_recompute_embeddings(many_biographies, capsys):
    packed_df = usable_vectors(embed_biographies(artists_clean(many_biographies)))
    assert count_python_operators(packed_df, capsys) == 2


@pytest.mark.parametrize("max_broadcast", [0, 1])
def test_search_excludes_texts_with_zero_vectors(spark, max_broadcast):
    def encode_by_length(texts):
        return np.tri(768, k=-1)[[len(text) for text in texts]]

    texts_df = spark.sql(
        "VALUES ('a', ''), ('b', 'x'), ('c', 'xxxx') AS texts(name, text)"
    )
    source = text_vectors(texts_df, "text", encode_by_length)
    queries_df = source.packed().filter("name <> 'c'").withColumn("query", col("name"))
    assert collect_sorted_tuples(
        search.nearest(queries_df, source, 5, max_broadcast)
    ) == [("b", 1, "c", 0.5)]


def test_stored_vectors_are_validated_and_scanned_in_one_python_operator(spark, capsys):
    ones = [1.0] * 768
    invalid_vectors = {
        "absent": None,
        "short": ones[1:],
        "gap": [None, *ones[1:]],
        "zero": [0.0] * 768,
    }
    vectors = {"asked": ones, **invalid_vectors, "famous": ones, "small": ones}
    rows = [
        {"artist_name": name, "bio_embedding": vector}
        for name, vector in vectors.items()
    ]
    log = [
        sighting(n, 0, ["a"], listeners=10**7 if n == "famous" else 200)
        for n in vectors
    ]
    embeddings_df = table(spark, rows, ARTIST_EMBEDDINGS)
    clean_df = artists_clean(table(spark, log))
    requests_df = table(
        spark, [{"request_id": 1, "artist_name": "asked"}], SEARCH_REQUESTS
    )
    niche_matches_df = search.similar_niche_artists(
        embeddings_df, clean_df, requests_df
    )
    all_matches_df = search.similar_artists(embeddings_df, requests_df)
    assert (
        count_python_operators(niche_matches_df, capsys)
        == count_python_operators(all_matches_df, capsys)
        == 1
    )
    assert collect_sorted_tuples(niche_matches_df, "similar_name") == [("small",)]
    assert collect_sorted_tuples(all_matches_df, "similar_name") == [
        ("famous",),
        ("small",),
    ]
