"""Tests that retractions rewrite only the affected log partitions and propagate to streams."""

import json
import random
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from tagflow.operators.cleaning import artists_clean
from tagflow.operators.cooccurrence import tag_co_occurrence
from tagflow.operators.history import artist_change_events
from tagflow.operators.quality import (
    CLEAN_TABLE,
    LOG_TABLE,
    latest_measurements,
    measure_tables,
)
from tagflow.plans.refresh import refresh_derived
from tagflow.plans.retraction import restore_runs, retract_runs
from tagflow.plans.warehouse import Warehouse
from tagflow.schemas import ARTISTS_RAW
from tagflow.sources.run_log import POSITION, RESETS, ConcurrentLogWriteError
from tagflow.streaming import activity, catalogue
from tagflow.streaming.follower import LogFollower, list_orphaned_state_folders
from tagflow.streaming.sources import stream_folder
from tagflow.streaming.state import follow_winner
from tests.comparison import assert_same_rows
from tests.odd_tables import make_edge_case_log
from tests.rows import day, sighting, table, collect_sorted_tuples
from tests.stops import stopped_after_writes

GOOD = [
    sighting(name, on, ["a", "b"], bio_summary="true")
    for name, on in zip("xyz", (1, 1, 5))
]
# The bad run shares a date partition with a good run. It retags two artists and adds a bogus one.
BAD_ROWS = [
    sighting(n, 5.5, ["c", "d"], run_id="bad", bio_summary="false") for n in "Xyw "
]
LATE_ROWS = [
    sighting("x", 3, ["a", "b"], listeners=2_000),
    sighting("w", 0, ["a", "b"]),
]


@contextmanager
def running(query):
    try:
        yield query
    finally:
        query.stop()


def assert_derived_from(warehouse, rows):
    clean_df = artists_clean(table(warehouse.spark, rows))
    assert_same_rows(warehouse.clean.read(), clean_df)
    assert_same_rows(warehouse.pairs.read(), tag_co_occurrence(clean_df))
    metrics_df = measure_tables(
        {LOG_TABLE: table(warehouse.spark, rows), CLEAN_TABLE: clean_df}, day(0)
    )
    assert_same_rows(
        *map(latest_measurements, (warehouse.measurements.read(), metrics_df))
    )


def get_data_file_mtimes(log):
    files = Path(log.folder.path).glob("*/run_date=*/*.parquet")
    return {path: path.stat().st_mtime_ns for path in files}


@pytest.mark.parametrize("same_run", [True, False])
def test_retraction_rewrites_only_files_containing_the_run(
    spark, warehouse, monkeypatch, same_run
):
    log = warehouse.log
    same_date_rows = [sighting("v", 5.1)]
    log.append(table(spark, GOOD + BAD_ROWS))
    log.append(table(spark, same_date_rows))
    if not same_run:
        monkeypatch.setattr("tagflow.sources.stored._written", {})
    mtimes_before = get_data_file_mtimes(log)
    [affected_file] = [
        p for p in mtimes_before if p.match("entry=0000000001_*/run_date=2025-01-06/*")
    ]
    retract_runs(warehouse, ["bad"])

    [rewritten_file] = get_data_file_mtimes(log).keys() - mtimes_before.keys()
    assert collect_sorted_tuples(
        spark.read.parquet(str(rewritten_file)), "artist_name"
    ) == [("z",)]
    assert list(dict(mtimes_before.items() - get_data_file_mtimes(log).items())) == (
        [affected_file] if same_run else []
    )
    assert log.superseded_paths() == ([] if same_run else [str(affected_file.parent)])
    for df in (log.read(), spark.sql(log.rows_sql())):
        assert_same_rows(df, table(spark, GOOD + same_date_rows))
    if same_run:
        assert spark.read.parquet(log.folder.path).count() == len(GOOD + same_date_rows)


def test_read_dates_prunes_other_partitions(spark, warehouse):
    warehouse.log.append(table(spark, GOOD))
    for path in get_data_file_mtimes(warehouse.log):
        if "2025-01-02" in str(path):
            path.write_bytes(b"damaged on purpose")
    df = warehouse.log.read_dates(date(2025, 1, 3), date(2025, 1, 6))
    assert collect_sorted_tuples(df, "artist_name") == [("z",)]


def test_correction_is_rejected_after_concurrent_append(spark, warehouse):
    warehouse.log.append(table(spark, GOOD))
    with pytest.raises(ConcurrentLogWriteError):
        warehouse.log.correct([], table(spark, GOOD), table(spark, []), at=0)
    assert warehouse.log.position() == 1


OBSERVATION_STRATEGY = st.fixed_dictionaries(
    {"run_ts": st.integers(0, 3), "listeners": st.integers(1, 2)}
)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(OBSERVATION_STRATEGY | st.integers(0, 3), max_size=10), st.randoms())
def test_latest_record_is_independent_of_arrival_order(changes, rng):
    active_rows, candidates = [], []
    for position, change in enumerate(changes, start=1):
        is_retraction = isinstance(change, int)
        active_rows = (
            [r for r in active_rows if r["run_ts"] != change]
            if is_retraction
            else [*active_rows, change]
        )
        latest = sorted(active_rows, key=lambda row: (row["run_ts"], row["listeners"]))[
            -1:
        ]
        row = (
            (latest or [dict.fromkeys(("run_ts", "listeners"))])[0]
            if is_retraction
            else change
        )
        candidate = {
            POSITION: position,
            RESETS: is_retraction,
            "run_ts": 0,
            "listeners": 0,
        } | row
        candidates.append(json.dumps(candidate))
    rng.shuffle(candidates)

    state = SimpleNamespace(exists=False)
    table_rows = []
    state.update = lambda value: vars(state).update(exists=True, get=value)
    for candidate in candidates:
        for emitted in follow_winner(
            ("X",), [pd.DataFrame({"offer": [candidate]})], state
        ):
            for sign, row in emitted.dropna().itertuples(index=False):
                (table_rows.append if sign > 0 else table_rows.remove)(json.loads(row))
    assert table_rows == (latest if changes else [])


def test_running_stream_applies_retraction_late_rows_and_restore(
    spark, warehouse, tmp_path
):
    replica = Warehouse(spark, str(tmp_path / "copy"))
    with (
        running(LogFollower(warehouse).follow("100 milliseconds")) as primary_query,
        running(
            catalogue.stream_artists_clean(
                stream_folder(spark, warehouse.log.folder.path, ARTISTS_RAW),
                replica,
                "1 second",
            )
        ) as replica_query,
    ):
        for apply_change, expected_rows in [
            (
                lambda: warehouse.log.append(table(spark, GOOD + BAD_ROWS)),
                GOOD + BAD_ROWS,
            ),
            (lambda: retract_runs(Warehouse(spark, warehouse.location), ["bad"]), GOOD),
            (lambda: warehouse.log.append(table(spark, LATE_ROWS)), GOOD + LATE_ROWS),
            (lambda: restore_runs(warehouse, ["bad"]), GOOD + LATE_ROWS + BAD_ROWS),
        ]:
            apply_change()
            primary_query.processAllAvailable()
            replica_query.processAllAvailable()
            assert_derived_from(warehouse, expected_rows)
            assert_same_rows(replica.clean.read(), warehouse.clean.read())
        with pytest.raises(RuntimeError, match="already maintains"):
            LogFollower(warehouse).catch_up()

        refresh_derived(warehouse, warehouse.log.read())
        warehouse.log.append(table(spark, LATE_ROWS))
        with pytest.raises(Exception, match="another job has written"):
            primary_query.processAllAvailable()
    assert warehouse.measurements.read().count() == 4 * len(warehouse.metrics)


def test_failed_batch_is_replayed_after_its_rows_are_retracted(spark, warehouse):
    warehouse.log.append(table(spark, GOOD))
    LogFollower(warehouse).catch_up()
    warehouse.log.append(
        table(spark, [*BAD_ROWS, sighting("v", 5.1, ["a", "b"]), LATE_ROWS[0]])
    )
    with stopped_after_writes(4):
        LogFollower(warehouse).catch_up()
    assert collect_sorted_tuples(warehouse.pairs.read(), "tag_a") == [("c",)]
    retract_runs(warehouse, ["bad"])
    warehouse.log.append(table(spark, LATE_ROWS[1:]))
    LogFollower(warehouse).catch_up()
    assert_derived_from(warehouse, [*GOOD, sighting("v", 5.1, ["a", "b"]), *LATE_ROWS])
    assert not list_orphaned_state_folders(warehouse)


def test_multiple_retractions_on_edge_case_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    rng, rows = random.Random(3), []
    log = make_edge_case_log(rng, rows=300)
    for step in range(2):
        warehouse.log.append(table(spark, log[step::2]))
        monkeypatch.setattr("tagflow.sources.stored._written", {})
        if not step:
            LogFollower(warehouse).catch_up()
        rows += log[step::2]
        bad_run_ids = {row["run_id"] for row in rng.sample(rows, 4)}
        retract_runs(warehouse, bad_run_ids)
        rows = [row for row in rows if row["run_id"] not in bad_run_ids]
    assert_derived_from(warehouse, rows)

    new_warehouse = Warehouse(spark, str(tmp_path / "newcomer"))
    catalogue.stream_derived_tables(
        warehouse.log.stream(), new_warehouse, lag=None
    ).awaitTermination()
    assert_derived_from(new_warehouse, rows)


def test_retraction_reverts_embeddings_to_previous_biography(spark, warehouse):
    def merge_and_collect():
        catalogue.stream_embedding_merge(
            warehouse.log.stream(), warehouse, None
        ).awaitTermination()
        return collect_sorted_tuples(
            warehouse.embeddings.read(), "artist_name", "source_run_id"
        )

    warehouse.log.append(table(spark, GOOD + BAD_ROWS))
    assert merge_and_collect() == [
        ("X", "bad"),
        ("w", "bad"),
        ("y", "bad"),
        ("z", "run-5"),
    ]
    retract_runs(warehouse, ["bad"])
    assert merge_and_collect() == [("x", "run-1"), ("y", "run-1"), ("z", "run-5")]


def test_report_streams_fail_on_retraction_and_rebuild_on_restart(spark, warehouse):
    jobs = (activity.stream_daily_activity, activity.stream_change_events)
    warehouse.log.append(table(spark, GOOD + BAD_ROWS))
    queries = [
        job(warehouse.log.stream(), warehouse, "200 milliseconds") for job in jobs
    ]
    with running(queries[0]), running(queries[1]):
        for query in queries:
            query.processAllAvailable()
        retract_runs(warehouse, ["bad"])
        for query in queries:
            with pytest.raises(StreamingQueryException, match="runs were retracted"):
                query.awaitTermination(120)
    warehouse.log.append(table(spark, LATE_ROWS))
    for job in jobs:
        job(warehouse.log.stream(), warehouse, lag=None).awaitTermination()
    expected_events_df = artist_change_events(table(spark, GOOD + LATE_ROWS))
    assert_same_rows(activity.events_table(warehouse).read(), expected_events_df)
    counts = collect_sorted_tuples(
        activity.activity_table(warehouse).read(), "row_count", "artists", "runs"
    )
    assert counts == [(1, 1, 1), (1, 1, 1), (1, 1, 1), (2, 2, 1)]


def test_external_stream_cannot_reintroduce_retracted_rows(spark, warehouse, tmp_path):
    def ingest(rows):
        warehouse.log.append(table(spark, rows))
        table(spark, rows).write.parquet(str(tmp_path / "inbox"), mode="append")
        stream_df = stream_folder(spark, str(tmp_path / "inbox"), ARTISTS_RAW)
        catalogue.stream_artists_clean(
            stream_df, warehouse, lag=None
        ).awaitTermination()

    ingest(GOOD + BAD_ROWS)
    retract_runs(warehouse, ["bad"])
    with pytest.raises(StreamingQueryException, match="runs were retracted"):
        ingest(LATE_ROWS)
    assert_same_rows(warehouse.clean.read(), artists_clean(table(spark, GOOD)))
