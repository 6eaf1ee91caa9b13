"""Tests for encoder consistency, encoder evaluation and embedding refresh cadence reports."""

import hashlib
from collections import defaultdict
from datetime import date
from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tagflow.operators.cleaning import artists_clean
from tagflow.operators.vectors.embedding import hashed_words, build_embedding_rows
from tagflow.operators.vectors.evaluation import compare_encoders
from tagflow.operators.vectors.fingerprint import Fingerprint
from tagflow.operators.vectors.provenance import vector_provenance
from tagflow.operators.vectors.schedule import replay_merges
from tagflow.plans.embeddings import (
    EncoderMismatch,
    adopt_encoder,
    bootstrap_embeddings,
    merge_changed_artists,
    merge_embeddings,
    stored_encoder,
)
from tagflow.plans.migration import migrate_embeddings
from tagflow.plans.warehouse import Warehouse
from tagflow.queries.catalogue import ARTISTS_CLEAN_SQL
from tagflow.queries.vectors import encoder_evaluation
from tagflow.schemas import ARTIST_EMBEDDINGS
from tagflow.streaming.catalogue import stream_embedding_merge
from tests.comparison import run_sql
from tests.rows import day, collect_dicts, sighting, table, collect_sorted_tuples

FIRST = partial(hashed_words, seed=1)
SECOND = partial(hashed_words, seed=2)


def make_clean_artists(spark, **bios):
    return artists_clean(
        table(spark, [sighting(n, bio_summary=bio) for n, bio in bios.items()])
    )


def test_fingerprint_matching_depends_only_on_encoder_output(spark):
    fingerprint = Fingerprint.of(spark, FIRST)
    equivalent = [
        lambda texts: hashed_words(texts, 1).tolist(),
        lambda texts: FIRST(texts) * 1.000001,
    ]
    assert all(
        fingerprint.matches(Fingerprint.of(spark, encoder)) for encoder in equivalent
    )
    different = [
        SECOND,
        lambda texts: 2 * FIRST(texts),
        lambda texts: FIRST([t[:999] for t in texts]),
    ]
    assert not any(
        fingerprint.matches(Fingerprint.of(spark, encoder)) for encoder in different
    )
    assert fingerprint.name == Fingerprint.of(spark, SECOND).name


@pytest.mark.parametrize("start", ["absent", "empty"])
def test_bootstrap_records_encoder_even_with_empty_input(spark, warehouse, start):
    if start == "empty":
        warehouse.embeddings.replace(table(spark, [], ARTIST_EMBEDDINGS))
    bootstrap_embeddings(warehouse.embeddings, make_clean_artists(spark), day(1), FIRST)
    session = spark.newSession()
    batches_before = warehouse.embeddings.batches()
    reopened = Warehouse(session, warehouse.location).embeddings
    for write in (bootstrap_embeddings, merge_embeddings, merge_changed_artists):
        with pytest.raises(EncoderMismatch):
            write(reopened, make_clean_artists(session), day(2), SECOND)
    assert reopened.batches() == batches_before and stored_encoder(reopened).made_all


def test_populated_table_retains_first_encoder_after_compaction(spark, warehouse):
    embeddings = warehouse.embeddings
    embeddings.max_change_sets = 1
    embeddings.replace(table(spark, [{"artist_name": "old"}], ARTIST_EMBEDDINGS))
    assert stored_encoder(embeddings) is None
    assert (
        merge_embeddings(
            embeddings, make_clean_artists(spark, a="loud"), day(1), SECOND
        )
        == 1
    )
    assert not stored_encoder(embeddings).made_all
    with pytest.raises(EncoderMismatch):
        merge_embeddings(
            embeddings, make_clean_artists(spark, a="quiet"), day(2), FIRST
        )
    vectors = dict(
        collect_sorted_tuples(embeddings.read(), "artist_name", "bio_embedding")
    )
    assert vectors == {"a": SECOND(["loud"])[0].tolist(), "old": None}


def make_embedding_row(name, bio, encoder=FIRST, **overrides):
    vector = encoder([bio])[0].tolist()
    digest = hashlib.sha256(bio.encode()).hexdigest()
    return {
        "artist_name": name,
        "bio_embedding": vector,
        "bio_hash": digest,
        **overrides,
    }


def test_provenance_validates_vectors_against_bios_matched_by_hash(spark):
    log = [sighting("a", bio_summary="loud"), sighting("a", 1, bio_summary="quiet")] * 2
    embedding_rows = [
        make_embedding_row("a", "loud"),
        make_embedding_row("b", "loud", lambda texts: FIRST(texts) * 1.000001),
        make_embedding_row("c", "loud", SECOND),
        make_embedding_row("d", "quiet", lambda texts: FIRST(texts) * 1.001),
        make_embedding_row("e", "never logged"),
        make_embedding_row("f", "loud", bio_hash=None),
        make_embedding_row("g", "loud", bio_embedding=None),
        make_embedding_row("h", "loud", bio_embedding=[1.0]),
    ]
    result_df = vector_provenance(
        table(spark, embedding_rows, ARTIST_EMBEDDINGS), table(spark, log), FIRST
    )
    expected_statuses = np.repeat(["reproduced", "different", "no_text", "unusable"], 2)
    assert collect_sorted_tuples(result_df) == list(zip("abcdefgh", expected_statuses))


@pytest.mark.parametrize("second_bio", ["loud", "never logged"])
def test_adopted_encoder_must_reproduce_stored_vectors(spark, warehouse, second_bio):
    embeddings = warehouse.embeddings
    log_df = table(spark, [sighting("a", bio_summary="loud")])
    rows = [make_embedding_row("a", "loud"), make_embedding_row("b", second_bio)]
    embeddings.replace(table(spark, rows, ARTIST_EMBEDDINGS))
    for source_df, encoder in [(log_df, SECOND), (log_df.limit(0), FIRST)]:
        with pytest.raises(EncoderMismatch, match="does not reproduce"):
            adopt_encoder(embeddings, source_df, encoder)
    assert stored_encoder(embeddings) is None
    assert (
        sum(adopt_encoder(embeddings, log_df, FIRST).values())
        == embeddings.read().count()
        == 2
    )
    assert stored_encoder(embeddings).made_all == (second_bio == "loud")
    assert embeddings.changes(embeddings.last_batch()).isEmpty()
    with pytest.raises(EncoderMismatch):
        merge_embeddings(embeddings, make_clean_artists(spark, c="new"), day(1), SECOND)


def test_stream_with_old_encoder_fails_after_migration(spark, warehouse):
    warehouse.log.append(table(spark, [sighting("a", bio_summary="loud")]))
    query = stream_embedding_merge(
        warehouse.log.stream(), warehouse, "100 milliseconds", FIRST
    )
    try:
        query.processAllAvailable()
        migrate_embeddings(
            warehouse, make_clean_artists(spark), warehouse.log.read(), day(1), SECOND
        )
        warehouse.log.append(table(spark, [sighting("b", bio_summary="quiet")]))
        with pytest.raises(StreamingQueryException, match="EncoderMismatch"):
            query.awaitTermination(120)
    finally:
        query.stop()
    assert collect_sorted_tuples(warehouse.embeddings.read(), "bio_embedding") == [
        (SECOND(["loud"])[0].tolist(),)
    ]


def test_slower_cadences_reduce_embedding_work_and_increase_staleness(spark):
    # Day 5 is a Monday. The bio changes and reverts, the name changes case, then tags are removed.
    log = [
        sighting("a", 5, bio_summary="one"),
        sighting("a", 12, bio_summary="other"),
        sighting("a", 14.9, bio_summary="one"),
        sighting("A", 30, bio_summary="é"),
        sighting("A", 32, [], bio_summary="untagged"),
        sighting(None, 70),
    ]
    replay_df = replay_merges(table(spark, log * 2))
    assert sorted(collect_sorted_tuples(replay_df.filter("cadence <> 'day'"))) == [
        ("month", date(2025, 1, 1), 1, 0, 1, 1, 25),
        ("month", date(2025, 2, 1), 0, 0, 0, 1, 0),
        ("month", date(2025, 3, 1), 0, 0, 0, 1, 0),
        ("week", date(2025, 1, 6), 1, 0, 3, 1, 6),
        ("week", date(2025, 1, 13), 0, 0, 0, 1, 2),
        ("week", date(2025, 1, 27), 0, 0, 0, 1, 2),
        ("week", date(2025, 3, 10), 0, 0, 0, 1, 0),
    ]
    daily_totals_df = (
        replay_df.filter("cadence = 'day'").drop("stored_rows").groupBy().sum()
    )
    assert collect_sorted_tuples(daily_totals_df) == [(2, 2, 12, 0)]


def reference_evaluation(data_dir):
    """Compute exact evaluation metrics by comparing all pairs of eligible artists."""
    query = f"""
        SELECT artist_name, popularity_tier, list_distinct(tags) AS tags, bio_summary, bio_embedding
        FROM ({ARTISTS_CLEAN_SQL}) JOIN artist_embeddings USING (artist_name)
        WHERE sha256(bio_summary) = bio_hash AND len(list_distinct(tags)) > 0
          AND len(bio_embedding) = 768 AND len([x FOR x IN bio_embedding IF isfinite(x)]) = 768
          AND len([x FOR x IN bio_embedding IF x <> 0]) > 0
        ORDER BY artist_name"""
    _, tiers, tags, bios, vectors = run_sql(query, data_dir).to_pydict().values()
    overlaps = np.array(
        [[len({*left} & {*right}) / len(left) for right in tags] for left in tags]
    )
    results = defaultdict(list)
    for encoder, matrix in {
        "stored": np.array(vectors),
        "candidate": hashed_words(bios),
    }.items():
        unit_vectors = matrix / np.linalg.norm(
            matrix.astype(float), axis=1, keepdims=True
        )
        for i, scores in enumerate((unit_vectors @ unit_vectors.T).round(6)):
            neighbors = [j for j in np.argsort(-scores, kind="stable") if j != i]
            means = overlaps[i, neighbors[:10]].mean(), overlaps[i, neighbors].mean()
            results[encoder, tiers[i]].append(means)
    return {
        key: (len(means), *np.mean(means, axis=0)) for key, means in results.items()
    }


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_evaluation_approximates_brute_force_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = reference_evaluation(data_dir)
    actual = collect_dicts(encoder_evaluation(spark, data_dir))
    assert len(actual) == len(expected) > 0
    for row in actual:
        artist_count, agreement, chance = expected[
            row["encoder"], row["popularity_tier"]
        ]
        assert (row["artists"], row["chance"]) == (artist_count, pytest.approx(chance))
        assert row["agreement"] == pytest.approx(agreement, abs=0.02)


def test_evaluation_metrics_are_null_for_single_eligible_artist(spark):
    clean_df = make_clean_artists(spark, alone="loud", unembedded="quiet")
    embeddings_df = build_embedding_rows(
        clean_df.selectExpr("*", "sha2('loud', 256) AS bio_hash"), day(0)
    )
    assert collect_sorted_tuples(compare_encoders(clean_df, embeddings_df, SECOND)) == [
        ("candidate", "niche", 1, None, None),
        ("stored", "niche", 1, None, None),
    ]
