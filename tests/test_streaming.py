"""Test that streaming tables match a full rebuild after late data, deletes, crashes and replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count_distinct

from tagflow.operators.cleaning import artists_clean
from tagflow.operators.cooccurrence import tag_co_occurrence
from tagflow.operators.history import artist_change_events
from tagflow.operators.quality import (
    LOG_TABLE,
    STANDARD_METRICS,
    Metric,
    latest_measurements,
)
from tagflow.plans.refresh import refresh_derived
from tagflow.plans.warehouse import Warehouse
from tagflow.schemas import API_RESPONSES, ARTISTS_RAW, STAGED_ARTISTS
from tagflow.streaming import activity, catalogue, landing
from tagflow.streaming.follower import LogFollower, UnrecoverableStateError
from tagflow.streaming.sources import stream_folder
from tests.comparison import assert_same_rows
from tests.odd_tables import make_edge_case_log
from tests.rows import (
    to_arrow_table,
    artist_page,
    sighting,
    table,
    collect_sorted_tuples,
)
from tests.stops import stopped_after_writes

BATCHES = [
    [sighting(name, 1, ["a", "b"]) for name in "wxy"] + [sighting("z", 9, ["c", "d"])],
    [sighting("W", 5, []), sighting("x", 5, ["c", "d"], listeners=5_000)],
    [sighting("w", 2, ["a", "b"]), sighting("x", 3, ["c", "d"], listeners=5_000)]
    + [sighting("late", 0, ["d", "c"]), sighting(" ", 1), sighting("y", 1, ["a", "b"])],
]


@pytest.fixture
def whole_log(spark):
    return table(spark, [row for batch in BATCHES for row in batch])


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Return a streaming job runner that simulates a crash after the second batch's first write."""

    def run_job(job, batches=BATCHES, schema=ARTISTS_RAW):
        source_dir = tmp_path / "source"
        source_dir.mkdir()

        def run_stream():
            reopened_warehouse = Warehouse(spark, warehouse.location, warehouse.metrics)
            job(
                stream_folder(spark, str(source_dir), schema),
                reopened_warehouse,
                lag=None,
            ).awaitTermination()

        for batch_id, batch in enumerate(batches):
            pq.write_table(
                to_arrow_table(batch, schema), source_dir / f"{batch_id}.parquet"
            )
            if batch_id != 1:
                run_stream()
                continue
            with stopped_after_writes():
                run_stream()

    return run_job


def test_late_row_does_not_restore_deleted_artist(feed, warehouse, whole_log):
    feed(catalogue.stream_artists_clean)
    assert collect_sorted_tuples(warehouse.clean.read(), "artist_name") == [
        ("late",),
        ("x",),
        ("y",),
        ("z",),
    ]
    assert_same_rows(warehouse.clean.read(), artists_clean(whole_log))


def test_tag_pairs_are_deleted_or_inserted_with_full_totals(feed, warehouse):
    feed(catalogue.stream_tag_co_occurrence)
    assert collect_sorted_tuples(warehouse.pairs.read()) == [
        ("c", "d", 3, 7_000, 7_000 / 3)
    ]


def test_metrics_are_recorded_once_per_non_empty_batch(feed, warehouse):
    distinct_runs = Metric("RUNS", count_distinct).on(LOG_TABLE, "run_id")
    warehouse.metrics = [*STANDARD_METRICS, distinct_runs]
    feed(catalogue.stream_metrics, [*BATCHES, [], [sighting(None, 1)]])
    blank_name_counts_df = warehouse.measurements.read().filter(
        "metric_name = 'DMF_NULL_ARTIST_NAME'"
    )
    assert collect_sorted_tuples(blank_name_counts_df, "value") == [
        (0,),
        (0,),
        (1,),
        (2,),
    ]
    run_counts_df = warehouse.measurements.read().filter("metric_name = 'RUNS'")
    assert collect_sorted_tuples(run_counts_df, "value") == [(2,), (3,), (6,), (6,)]


def test_late_observation_updates_change_event_time(feed, warehouse, whole_log):
    feed(activity.stream_change_events)
    assert_same_rows(
        activity.events_table(warehouse).read(), artist_change_events(whole_log)
    )


def test_daily_activity_counts_duplicates_as_rows_but_not_as_artists(feed, warehouse):
    feed(activity.stream_daily_activity)
    second_day_df = (
        activity.activity_table(warehouse).read().filter("run_day = DATE '2025-01-02'")
    )
    assert collect_sorted_tuples(second_day_df.drop("run_day")) == [
        ("snowball", 5, 1, 3, 1)
    ]


def test_embeddings_use_latest_biography_and_are_never_deleted(feed, warehouse):
    batches = [
        [sighting("a", 1, bio_summary="first"), sighting("b", 1, bio_summary="kept")],
        [
            sighting("a", 3, bio_summary="newest"),
            sighting("b", 3, [], bio_summary="untagged"),
        ],
        [sighting("a", 2, bio_summary="late")],
    ]
    feed(catalogue.stream_embedding_merge, batches)
    stored_rows = collect_sorted_tuples(
        warehouse.embeddings.read(), "artist_name", "source_run_id"
    )
    assert stored_rows == [("a", "run-3"), ("b", "run-1")]


def test_earlier_attempt_replaces_or_deletes_document(feed, warehouse):
    batches = [
        [artist_page("a", 1, [], attempt=2), artist_page("b", 1, [], attempt=1)],
        [
            artist_page("a", 2, [], attempt=1),
            {**artist_page("b", 2, []), "body": '{"error": 6}'},
        ],
        [
            artist_page("a", 3, [], attempt=3),
            {**artist_page("a", 4, []), "body": "{made-up junk"},
        ],
    ]
    feed(landing.stream_artist_documents, batches, API_RESPONSES)
    assert collect_sorted_tuples(
        landing.documents_table(warehouse).read(), "requested", "listeners"
    ) == [("a", 2)]


def test_each_staged_row_is_stored_exactly_once(feed, warehouse):
    valid_row = {"run_id": "r", "run_ts": "2025-01-01 00:00:00"}
    batches = [
        [
            {**valid_row, "staged_id": n},
            {**valid_row, "staged_id": n + 3, "run_ts": "soon"},
        ]
        for n in range(3)
    ]
    feed(landing.stream_append_observations, batches, STAGED_ARTISTS)
    assert collect_sorted_tuples(
        landing.accepted_log(warehouse).read(), "staged_id"
    ) == [(0,), (1,), (2,)]
    rejected_rows = collect_sorted_tuples(
        landing.rejects_log(warehouse).read(), "staged_id", "run_ts", "reject_reason"
    )
    assert rejected_rows == [(n, "soon", "run_ts") for n in (3, 4, 5)]


def test_stream_with_trigger_interval_processes_log_appends(spark, warehouse):
    warehouse.log.append(table(spark, BATCHES[0]))
    stream_df = stream_folder(spark, warehouse.log.folder.path, ARTISTS_RAW)
    query = catalogue.stream_artists_clean(stream_df, warehouse, lag="100 milliseconds")
    try:
        query.processAllAvailable()
        warehouse.log.append(table(spark, BATCHES[1]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(warehouse.clean.read(), artists_clean(warehouse.log.read()))


def test_batch_is_applied_exactly_once_despite_crash_after_each_write(spark, warehouse):
    log_rows = make_edge_case_log(random.Random(5), rows=300)
    follower = LogFollower(warehouse)
    first_df, second_df, third_df = (
        table(spark, log_rows[start::3]) for start in range(3)
    )
    warehouse.log.append(first_df)
    follower.catch_up()
    warehouse.log.append(second_df)
    for _ in (
        "feed",
        "clean",
        "differences",
        "pairs",
        "clean totals",
        "log totals",
        "results",
    ):
        with stopped_after_writes():
            follower.catch_up()
    warehouse.log.append(third_df)
    follower.catch_up()
    rebuilt_df = artists_clean(table(spark, log_rows))
    assert_same_rows(warehouse.clean.read(), rebuilt_df)
    assert_same_rows(warehouse.pairs.read(), tag_co_occurrence(rebuilt_df))
    blank_name_counts_df = warehouse.measurements.read().filter(
        "metric_name = 'DMF_NULL_ARTIST_NAME'"
    )
    assert sorted(collect_sorted_tuples(blank_name_counts_df, "value")) == [
        (
            sum(
                not (row["artist_name"] or "").strip(" ")
                for n in range(num_batches)
                for row in log_rows[n::3]
            ),
        )
        for num_batches in (1, 2, 3)
    ]

    committed_batches = warehouse.clean.batches(), warehouse.pairs.batches()
    warehouse.log.append(second_df)
    assert follower.catch_up().isEmpty()
    assert (warehouse.clean.batches(), warehouse.pairs.batches()) == committed_batches


def test_stream_recovers_from_crash_between_clean_and_pair_writes(
    spark, warehouse, tmp_path
):
    def run_stream():
        stream_df = stream_folder(spark, str(tmp_path / "source"), ARTISTS_RAW)
        catalogue.stream_derived_tables(
            stream_df, warehouse, lag=None
        ).awaitTermination()

    table(spark, BATCHES[0]).write.parquet(str(tmp_path / "source"))
    with stopped_after_writes(2):
        run_stream()
    assert warehouse.clean.exists() and not warehouse.pairs.exists()
    run_stream()
    assert (warehouse.clean.read().count(), warehouse.pairs.read().count()) == (4, 1)


def test_incremental_and_full_refreshes_can_alternate(spark, warehouse):
    log_rows = make_edge_case_log(random.Random(6), rows=400)
    for step in range(4):
        warehouse.log.append(table(spark, log_rows[step::4]))
        if step % 2:
            LogFollower(warehouse, measure=False).catch_up()
        else:
            refresh_derived(warehouse, warehouse.log.read())
        rebuilt_df = artists_clean(warehouse.log.read())
        assert_same_rows(warehouse.clean.read(), rebuilt_df)
        assert_same_rows(warehouse.pairs.read(), tag_co_occurrence(rebuilt_df))


def test_tables_built_from_unknown_log_are_not_modified(spark, warehouse, tmp_path):
    refresh_derived(warehouse, table(spark, BATCHES[0]))
    warehouse.log.append(table(spark, BATCHES[1]))
    for stream_df in (
        warehouse.log.stream(),
        stream_folder(spark, str(tmp_path), ARTISTS_RAW),
    ):
        with pytest.raises(UnrecoverableStateError):
            catalogue.stream_derived_tables(stream_df, warehouse, lag=None)
    assert (warehouse.clean.read().count(), warehouse.pairs.read().count()) == (4, 1)


def test_large_batch_does_not_read_existing_table_files(spark, warehouse):
    def ingest_batch(day_offset, tag, listeners):
        artists = [
            sighting(f"n{n}", day_offset, [tag, f"{n % 7}"], listeners=listeners)
            for n in range(1_000)
        ]
        warehouse.log.append(
            table(spark, [*artists, sighting(f"only {day_offset}", day_offset)])
        )
        LogFollower(warehouse).catch_up()
        activity.stream_change_events(
            warehouse.log.stream(), warehouse, None
        ).awaitTermination()

    ingest_batch(1, "old", 1_000)
    folders = (
        Path(stored_table.folder.path)
        for stored_table in (warehouse.log, *warehouse.derived.values())
    )
    backups = {
        path: path.read_bytes()
        for folder in folders
        for path in folder.rglob("*.parquet")
    }
    for path in backups:
        path.write_bytes(b"damaged on purpose, so that any read fails")
    ingest_batch(2, "new", 50_000)
    for path, contents in backups.items():
        path.write_bytes(contents)

    log_df = warehouse.log.read()
    assert_same_rows(warehouse.clean.read(), artists_clean(log_df))
    assert_same_rows(warehouse.pairs.read(), tag_co_occurrence(artists_clean(log_df)))
    assert_same_rows(
        activity.events_table(warehouse).read(), artist_change_events(log_df)
    )
    metric_values = collect_sorted_tuples(
        latest_measurements(warehouse.measurements.read()), "metric_name", "value"
    )
    assert dict(metric_values)["DMF_NICHE_RATE"] == 0.2
