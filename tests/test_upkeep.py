"""Tests for serving, retracting and migrating tables, including recovery from partial writes."""

import hashlib
from itertools import permutations

import numpy as np
import pytest

from tagflow.config import EMBEDDING_DIMS
from tagflow.operators.vectors.embedding import hashed_words
from tagflow.plans import migration, retraction
from tagflow.plans.deploy import Deployment
from tagflow.plans.embeddings import EncoderMismatch, require_encoder, stored_encoder
from tagflow.plans.refresh import refresh_derived
from tagflow.plans.retraction import (
    IncompleteRetractionError,
    restore_runs,
    retract_runs,
)
from tagflow.plans.warehouse import Warehouse
from tagflow.queries import upkeep
from tagflow.schemas import ARTIST_EMBEDDINGS, ARTISTS_RAW
from tagflow.streaming.catalogue import stream_catalogue
from tagflow.streaming.follower import LogFollower
from tagflow.streaming.sources import stream_folder
from tests.comparison import assert_same_rows, run_sql
from tests.rows import day, sighting, table, collect_sorted_tuples
from tests.stops import stopped_at

DEFAULT_ENCODER = "tagflow.operators.vectors.embedding:hashed_words"

GOOD_ROWS = [sighting(name, 0, ["a", "b"], run_id="good") for name in "xyz"]
# The bad run removes x's tags, inflates y's listener count and writes a new artist twice.
BAD_ROWS = [
    sighting("x", 1, [], run_id="bad"),
    sighting("Y", 1, ["a", "b"], run_id="bad", listeners=9_000),
    *[sighting("ghost", 1, run_id="bad")] * 2,
]


def vector(name, bio=None, run_id=None):
    return {
        "artist_name": name,
        "bio_embedding": [9.0] * EMBEDDING_DIMS,
        "bio_hash": None if bio is None else hashlib.sha256(bio.encode()).hexdigest(),
        "source_run_id": run_id,
    }


@pytest.fixture
def spoilt(spark, warehouse):
    warehouse.log.append(table(spark, GOOD_ROWS + BAD_ROWS[:1]), "007")
    warehouse.log.append(table(spark, BAD_ROWS[1:]), "only-bad")
    vectors = [vector("x", run_id="good"), vector("ghost", run_id="bad"), vector("z")]
    warehouse.embeddings.replace(table(spark, vectors, ARTIST_EMBEDDINGS))
    refresh_derived(warehouse, warehouse.log.read())
    return warehouse


def assert_retracted(spark, warehouse, bad_rows=BAD_ROWS):
    assert_same_rows(warehouse.log.read(), table(spark, GOOD_ROWS))
    assert_same_rows(warehouse.retracted_rows.read(), table(spark, bad_rows))
    expected_vectors_df = table(
        spark, [vector("ghost", run_id="bad")], ARTIST_EMBEDDINGS
    )
    assert_same_rows(warehouse.retracted_vectors.read(), expected_vectors_df)
    assert collect_sorted_tuples(warehouse.embeddings.read(), "artist_name") == [
        ("x",),
        ("z",),
    ]
    assert collect_sorted_tuples(warehouse.clean.read(), "artist_name") == [
        ("x",),
        ("y",),
        ("z",),
    ]
    assert collect_sorted_tuples(warehouse.pairs.read()) == [
        ("a", "b", 3, 3_000, 1_000.0)
    ]


@pytest.mark.parametrize(
    ("broadcast_bytes", "listed"), [(0, 0), (1_000, 0), (1_000, 2)]
)
def test_retraction_reverts_to_previous_records(
    spark, spoilt, monkeypatch, broadcast_bytes, listed
):
    monkeypatch.setattr(retraction, "MAX_BROADCAST_KEY_BYTES", broadcast_bytes)
    monkeypatch.setattr(retraction, "MAX_LISTED_RUNS", listed)
    assert collect_sorted_tuples(retract_runs(spoilt, ["bad", "GOOD"])) == [
        ("artist_embeddings", 3, 0, 0, 1, 2, None),
        ("artists_clean", 3, 1, 1, 1, 3, 3_000),
        ("artists_raw", 7, 0, 0, 4, 3, None),
        ("tag_co_occurrence", 0, 1, 0, 0, 1, 3_000),
    ]
    assert_retracted(spark, spoilt)


def test_interrupted_retraction_resumes_without_data_loss_or_duplicates(spark, spoilt):
    for target, method in [
        (spoilt.retracted_vectors, "append"),
        (spoilt.embeddings, "merge"),
        (spoilt.clean, "merge"),
        (spoilt.pairs, "merge"),
        (spoilt.log, "correct"),
    ]:
        with stopped_at(target, method):
            retract_runs(spoilt, ["bad"])
        assert spoilt.log.read().count() == 7
    late_duplicate = BAD_ROWS[-1:]
    spoilt.log.append(table(spark, late_duplicate))
    for _ in range(2):
        retract_runs(Warehouse(spark, spoilt.location), ["bad"])
        assert_retracted(spark, spoilt, BAD_ROWS + late_duplicate)


def test_incremental_ingestion_continues_after_retraction(spark, spoilt):
    Deployment(spoilt, prefix="mended_").deploy()
    spoilt.access.grant("DSS_ROLE", spoilt.access.own_name)
    LogFollower(spoilt).catch_up()
    retract_runs(Warehouse(spark, spoilt.location), ["bad"])
    assert spark.table("mended_raw.artists_raw").count() == 3
    assert spoilt.log.batches() == ["007", "only-bad"]
    assert spoilt.log.append(table(spark, BAD_ROWS[1:]), "only-bad") == 0

    reopened = Warehouse(spark, spoilt.location)
    reopened.log.append(
        table(spark, [sighting("y", 0.5, ["a", "b"], listeners=2_000)]), "new"
    )
    LogFollower(reopened).catch_up()
    assert spark.table("mended_raw.artists_raw").count() == 4
    assert (
        spark.table("mended_analytics.tag_co_occurrence").first().total_listeners
        == 4_000
    )


def test_failure_after_log_correction_exposes_no_duplicates_to_sql_readers(
    spark, spoilt
):
    spoilt.log.append(table(spark, [sighting("same date", 1), BAD_ROWS[0]]))
    Deployment(spoilt, prefix="between_").register()
    with stopped_at(spoilt.log, "after_write"):
        retract_runs(spoilt, ["bad"])
    assert spark.table("between_raw.artists_raw").count() == 9
    retract_runs(spoilt, ["bad"])
    assert spark.table("between_raw.artists_raw").count() == 4
    assert spoilt.retracted_rows.read().count() == 5


def test_retracting_all_runs_keeps_only_vector_without_run_id(spark, spoilt):
    non_empty_tables_df = retract_runs(spoilt, ["bad", "good"]).filter("rows_after > 0")
    assert collect_sorted_tuples(non_empty_tables_df, "table_name", "rows_after") == [
        ("artist_embeddings", 1)
    ]
    assert Warehouse(spark, spoilt.location).log.read().isEmpty()


def collect_published_tables(warehouse):
    return {
        name: collect_sorted_tuples(stored_table.read())
        for name, (_, stored_table) in warehouse.published.items()
    }


def test_run_can_be_retracted_and_restored_repeatedly(spoilt):
    original = collect_published_tables(spoilt)
    for run_ids in (["bad", "good"], None):
        retract_runs(spoilt, ["bad"])
        assert retraction.quarantined_rows(spoilt).count() == len(BAD_ROWS)
        assert collect_sorted_tuples(restore_runs(spoilt, run_ids)) == [
            ("artist_embeddings", 2, 1, 0, 0, 3, None),
            ("artists_clean", 3, 1, 1, 1, 3, 11_000),
            ("artists_raw", 3, 4, 0, 0, 7, None),
            ("tag_co_occurrence", 1, 0, 0, 1, 0, 0),
        ]
        assert collect_published_tables(spoilt) == original


def test_interrupted_restore_resumes_without_data_loss_or_duplicates(spark, spoilt):
    original = collect_published_tables(spoilt)
    with stopped_at(spoilt.embeddings, "merge"):
        retract_runs(spoilt, ["bad"])
    with pytest.raises(IncompleteRetractionError):
        restore_runs(spoilt)
    retract_runs(spoilt, ["bad"])
    for failure_point in [
        (spoilt.log, "append"),
        (spoilt.clean, "merge"),
        (spoilt.pairs, "merge"),
    ]:
        with stopped_at(*failure_point):
            restore_runs(spoilt, ["bad"])
    restore_runs(Warehouse(spark, spoilt.location), ["bad"])
    assert (
        collect_published_tables(spoilt) == original
        and retraction.quarantined_rows(spoilt).isEmpty()
    )


@pytest.mark.parametrize("meanwhile", ["migrated", "embedded again"])
def test_restore_does_not_mix_encoders_or_overwrite_newer_vectors(
    spark, warehouse, meanwhile
):
    warehouse.embeddings.replace(
        table(spark, [vector("x", "old", "bad")], ARTIST_EMBEDDINGS)
    )
    retract_runs(warehouse, ["bad"])
    if meanwhile == "migrated":
        clean_df = warehouse.clean.read()
        log_df = warehouse.log.read()
        migration.migrate_embeddings(warehouse, clean_df, log_df, day(9), hashed_words)
    else:
        warehouse.embeddings.merge(
            table(spark, [vector("x", "new", "good")], ARTIST_EMBEDDINGS)
        )
    before = collect_sorted_tuples(warehouse.embeddings.read())
    restore_runs(warehouse)
    assert collect_sorted_tuples(warehouse.embeddings.read()) == before


def test_update_modes_can_run_in_any_order(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    input_dir = str(tmp_path / "inbox")
    Deployment(warehouse, prefix="mixed_").deploy()
    reader_session = spark.newSession()

    def run_incremental(df):
        warehouse.log.append(df)
        LogFollower(warehouse).catch_up()

    def run_full_refresh(df):
        warehouse.log.append(df)
        refresh_derived(warehouse, warehouse.log.read())

    def run_stream(df):
        df.write.parquet(input_dir, mode="append")
        stream_df = stream_folder(spark, input_dir, ARTISTS_RAW)
        stream_catalogue(stream_df, warehouse, lag=None).awaitTermination()

    updates = [
        run_incremental,
        run_full_refresh,
        run_stream,
        run_incremental,
        run_stream,
        run_full_refresh,
        run_incremental,
    ]
    assert set(zip(updates, updates[1:])) == set(
        permutations([run_incremental, run_full_refresh, run_stream], 2)
    )
    warehouse.log.append(table(spark, GOOD_ROWS))
    for artist_count, update in enumerate(updates, start=4):
        stale_row = sighting(f"n{artist_count - 1}", -1, [])
        update(table(spark, [sighting(f"n{artist_count}", 1, ["a", "b"]), stale_row]))
        for role, is_visible in {
            "DSS_ROLE": True,
            "ANALYST": artist_count >= 10,
        }.items():
            warehouse.access.grant(role, warehouse.access.own_name)
            pairs_df = reader_session.table("mixed_analytics.tag_co_occurrence")
            assert (
                collect_sorted_tuples(pairs_df, "artist_count")
                == [(artist_count,)] * is_visible
            )
        assert (
            reader_session.table("mixed_analytics.artists_clean").count()
            == artist_count
        )


def test_interrupted_update_leaves_tables_readable_and_recovers(spark, warehouse):
    Deployment(warehouse, prefix="halted_").deploy()
    warehouse.access.grant("DSS_ROLE", warehouse.access.own_name)
    follower = LogFollower(warehouse)
    warehouse.log.append(table(spark, GOOD_ROWS))
    with stopped_at(warehouse.pairs, "replace"):
        follower.catch_up()
    assert spark.table("halted_analytics.artists_clean").count() == 3
    assert spark.table("halted_analytics.tag_co_occurrence").isEmpty()
    warehouse.log.append(table(spark, [sighting("w", 0, ["a", "b"])]))
    follower.catch_up()
    assert collect_sorted_tuples(
        spark.table("halted_analytics.tag_co_occurrence"), "artist_count"
    ) == [(4,)]


OLD_VECTORS = [
    vector("current", "outdated words", "old"),
    vector("CURRENT", "loud guitars", "old"),
    vector("dropped", "quiet piano", None),
    vector("blank", " ", "old"),
    vector("unhashed"),
    vector("unknown", "never logged", "old"),
]


@pytest.fixture
def migrate(spark, warehouse):
    rows = [
        sighting("current", bio_summary="loud guitars", run_id="new"),
        *[sighting(None, bio_summary="quiet piano", listeners=1)] * 2,
        sighting("blank", bio_summary=" "),
        sighting("never embedded", bio_summary="drums"),
    ]
    log_df = table(spark, rows)
    refresh_derived(warehouse, log_df)
    warehouse.embeddings.replace(table(spark, OLD_VECTORS, ARTIST_EMBEDDINGS))
    clean_df = warehouse.clean.read()
    return lambda encoder: migration.migrate_embeddings(
        warehouse, clean_df, log_df, day(9), encoder
    )


def test_migration_recovers_biographies_and_quarantines_unrecoverable_rows(
    spark, warehouse, migrate
):
    def random_encoder(texts):
        return np.random.default_rng().random((len(texts), EMBEDDING_DIMS))

    random_encoder.name = "unsteady-1"
    lost_origins = dict.fromkeys(["blank", "unhashed", "unknown"], "lost")
    expected_origins = {
        "current": "clean",
        "CURRENT": "log",
        "dropped": "log",
        **lost_origins,
    }
    assert dict(collect_sorted_tuples(migrate(random_encoder))) == expected_origins
    embeddings_df = warehouse.embeddings.read()
    assert collect_sorted_tuples(
        embeddings_df, "artist_name", "embedded_at", "source_run_id"
    ) == [
        ("CURRENT", day(9), "old"),
        ("current", day(9), "new"),
        ("dropped", day(9), None),
    ]
    vectors = dict(collect_sorted_tuples(embeddings_df, "artist_name", "bio_embedding"))
    assert vectors["current"] == vectors["CURRENT"] != vectors["dropped"]
    assert max(map(max, vectors.values())) <= 1
    expected_quarantined_df = table(spark, OLD_VECTORS[3:], ARTIST_EMBEDDINGS)
    assert_same_rows(warehouse.lost_vectors.read(), expected_quarantined_df)

    for _ in range(2):
        warehouse.embeddings.replace(warehouse.embeddings.read())
    assert stored_encoder(warehouse.embeddings).made_all
    with pytest.raises(EncoderMismatch, match="unsteady-1"):
        require_encoder(warehouse.embeddings, hashed_words)


def test_interrupted_migration_keeps_table_and_encoder_metadata_consistent(
    spark, warehouse, migrate
):
    with pytest.raises(Exception, match="768 finite values"):
        migrate(lambda texts: np.ones((len(texts), 3)))
    with stopped_at(warehouse.embeddings, "replace"):
        migrate(hashed_words)
    assert_same_rows(
        warehouse.embeddings.read(), table(spark, OLD_VECTORS, ARTIST_EMBEDDINGS)
    )
    assert stored_encoder(warehouse.embeddings) is None

    with stopped_at(warehouse.embeddings, "after_write"):
        migrate(hashed_words)
    assert stored_encoder(warehouse.embeddings).fingerprint.name == DEFAULT_ENCODER
    assert (
        warehouse.embeddings.read().count()
        == warehouse.lost_vectors.read().count()
        == 3
    )


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_migration_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    migrated_df = upkeep.encoder_migration(spark, data_dir)
    assert_same_rows(
        migrated_df.drop("bio_embedding"),
        run_sql(upkeep.MIGRATED_ORIGINS_SQL, data_dir),
    )
    assert migrated_df.filter("isnull(bio_embedding) != (origin = 'lost')").isEmpty()
