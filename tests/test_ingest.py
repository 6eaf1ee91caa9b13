"""Tests for ingestion and the nightly run, including recovery from interruptions."""

import json
from collections import Counter

import pytest

from tagflow.operators.changes import get_latest_baseline, sample_artists_to_refresh
from tagflow.operators.gates import RowCountRule
from tagflow.plans import ingest, nightly
from tagflow.plans.warehouse import Warehouse
from tagflow.queries import ingestion
from tagflow.queries.crawl import CHART_SEED_ROWS_SQL
from tagflow.schemas import CRAWL_RUNS, STAGED_ARTISTS, SchemaMismatchError
from tagflow.sources.tables import scan_table
from tests.comparison import run_sql
from tests.rows import (
    artist_page,
    chart_page,
    crawl,
    day,
    collect_dicts,
    response,
    sighting,
    table,
    collect_sorted_tuples,
    write_tables,
)
from tests.walk_model import reference_crawl_outcomes

LANDING_TABLES = {
    "crawl_runs": [crawl(), crawl("silent"), crawl("done")],
    "api_responses": [
        chart_page({"A": 1_000}),
        chart_page({"Z": 1_000}, run_id="done"),
        artist_page("A", 1_000, ["rock", "indie"]),
        artist_page("Steady", 1_100, ["Rock"], phase="refresh"),
        artist_page("Rising", 1_101, ["rock"], phase="refresh"),
        artist_page("Stranger", 5, ["rock"], phase="refresh"),
    ],
    "artists_raw": [sighting("Steady"), sighting("Rising")],
    "run_ledger": [{"run_id": "done", "run_ts": day(0), "status": "success"}],
}


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path / "input", **LANDING_TABLES)


def ingest_landing_tables(warehouse, data_dir):
    tables = (
        scan_table(warehouse.spark, data_dir, n)
        for n in ("crawl_runs", "api_responses")
    )
    return ingest.ingest_run(warehouse, *tables)


def test_ingestion_interrupted_before_log_write_is_fully_retried(
    warehouse, data_dir, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    warehouse.load(data_dir, "artists_raw", "run_ledger")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse.log, "append", raise_interrupted)
        ingest_landing_tables(warehouse, data_dir)
    assert warehouse.ledger.read().count() == 1

    result = ingest_landing_tables(warehouse, data_dir)
    assert collect_sorted_tuples(
        result.ledger_rows.drop("run_ts", "elapsed_seconds", "config")
    ) == [
        ("crawl", "success", 3, 2, 1, 2, 2),
        ("silent", "empty", 0, 0, 0, 0, 0),
    ]
    config = json.loads(result.ledger_rows.first().config)
    assert len(config) == 9 and config["MAX_NEW_ARTISTS"] == 5_000
    appended_df = warehouse.log.read().filter("run_id = 'crawl'")
    assert collect_sorted_tuples(
        appended_df, "artist_name", "source", "tags", "run_ts"
    ) == [
        ("A", "chart_seed", "[]", day(100)),
        ("A", "snowball", '["rock","indie"]', day(100)),
        ("Rising", "refresh", '["rock"]', day(100)),
    ]
    rerun = ingest_landing_tables(warehouse, data_dir)
    assert (
        rerun.log_rows,
        rerun.ledger_rows.count(),
        warehouse.log.read().count(),
    ) == (0, 0, 5)


def test_ingestion_interrupted_before_ledger_write_completes_exactly_once(
    spark, data_dir
):
    assert collect_sorted_tuples(ingestion.ingest_restart(spark, data_dir)) == [
        ("crawl", 1, 1, 1, 1),
        ("done", 0, 0, 0, 1),
        ("silent", 0, 0, 0, 1),
    ]


def test_nightly_step_statuses_for_first_run_rerun_and_stale_data(spark, tmp_path):
    landing_tables = {
        "crawl_runs": [crawl()],
        "api_responses": LANDING_TABLES["api_responses"],
    }
    data_dir = write_tables(tmp_path / "input", **landing_tables)
    location = str(tmp_path / "stored")

    first_run = nightly.nightly_run(spark, data_dir, location, day(100.25))
    assert [step[1:] for step in first_run] == [
        ("ingest", "pass", 2),
        ("record_count", "pass", 2),
        ("freshness", "pass", 1),
        ("refresh_clean", "pass", 1),
        ("refresh_pairs", "pass", 0),
        ("measure", "pass", 4),
        ("duplicates", "pass", 0),
    ]

    strict_warehouse = Warehouse(
        spark, location, row_rules={"artists_raw": RowCountRule(soft_minimum=3)}
    )
    rerun = nightly.run_steps(strict_warehouse, data_dir, day(101))
    assert [step[2:] for step in rerun[:3]] == [("pass", 0), ("warn", 2), ("pass", 1)]
    assert not nightly.has_failed(rerun)

    stale_run = nightly.nightly_run(spark, data_dir, location, day(101.001))
    assert [step[2:] for step in stale_run[2:]] == [
        ("fail", 0),
        *[("skipped", None)] * 4,
    ]
    assert strict_warehouse.measurements.read().count() == 8


def test_ledger_and_nightly_counts_reconcile_on_edge_case_data(spark, odd_dir):
    landing_dfs = [
        scan_table(spark, odd_dir, name) for name in ("crawl_runs", "api_responses")
    ]
    seed_counts, update_counts = (
        Counter(run_sql(statement, odd_dir)["run_id"].to_pylist())
        for statement in (CHART_SEED_ROWS_SQL, ingestion.REFRESH_CHANGED_ARTISTS_SQL)
    )
    expected = []
    for run_id, (emitted, artist_count, tag_count) in reference_crawl_outcomes(
        *landing_dfs
    ).items():
        added = seed_counts[run_id] + len(emitted)
        counters = (
            added + update_counts[run_id],
            added,
            update_counts[run_id],
            artist_count + len(emitted),
            tag_count,
        )
        expected.append((run_id, *counters))
    assert collect_sorted_tuples(
        ingestion.ingest_run(spark, odd_dir).drop("run_ts", "status")
    ) == sorted(expected)

    rows_written = sum(row[1] for row in expected)
    step_values = dict(
        collect_sorted_tuples(
            ingestion.nightly_run(spark, odd_dir, day(180)), "step", "value"
        )
    )
    assert (
        step_values["ingest"] == rows_written > 0 and step_values["refresh_pairs"] > 0
    )
    assert (
        step_values["record_count"]
        == scan_table(spark, odd_dir, "artists_raw").count() + rows_written
    )


def test_append_observations_reports_rejected_row_count(spark, warehouse):
    valid_row = {"staged_id": 1, "run_id": "r", "run_ts": "2025-01-01 00:00:00"}
    invalid_row = {**valid_row, "staged_id": 2, "listeners": "many"}

    def append(rows, batch_id=None):
        return ingest.append_observations(
            warehouse.log, table(spark, rows, STAGED_ARTISTS), batch_id
        )

    assert append([]) == ingest.AppendResult(0, 0)
    assert append([invalid_row]) == ingest.AppendResult(0, 1)
    assert not warehouse.log.exists()
    assert append([valid_row, invalid_row], "monday") == ingest.AppendResult(1, 1)
    assert append([valid_row, invalid_row], "monday").written == 0
    with pytest.raises(SchemaMismatchError, match="mbid"):
        ingest.append_observations(
            warehouse.log, table(spark, [valid_row], STAGED_ARTISTS).drop("mbid")
        )


def test_refresh_sample_is_uniform_fixed_size_and_deterministic(spark):
    log = [sighting(f"Act {i}") for i in range(20)] + [sighting("ACT 0")] * 100
    baseline_df = get_latest_baseline(table(spark, log))
    crawls_df = table(spark, [crawl(str(i)) for i in range(800)], CRAWL_RUNS)
    sample = collect_dicts(sample_artists_to_refresh(crawls_df, baseline_df, size=5))
    assert Counter(row["draw_no"] for row in sample) == dict.fromkeys(range(1, 6), 800)
    assert len({(row["run_id"], row["name_key"]) for row in sample}) == 4_000
    sample_counts = Counter(row["name_key"] for row in sample)
    assert len(sample_counts) == 20 and all(
        150 < count < 250 for count in sample_counts.values()
    )
    repartitioned_sample = collect_dicts(
        sample_artists_to_refresh(
            crawls_df.repartition(3), baseline_df.repartition(7), size=5
        )
    )
    assert sorted(repartitioned_sample, key=repr) == sorted(sample, key=repr)


@pytest.mark.parametrize("known", [0, 3])
def test_refresh_sample_includes_all_artists_when_baseline_is_small(spark, known):
    baseline_df = get_latest_baseline(
        table(spark, [sighting(str(i)) for i in range(known)])
    )
    sample_df = sample_artists_to_refresh(
        table(spark, [crawl()], CRAWL_RUNS), baseline_df
    )
    assert collect_sorted_tuples(sample_df, "name_key") == [
        (str(i),) for i in range(known)
    ]


def test_ledger_records_elapsed_time_per_crawl(warehouse, tmp_path):
    responses = [
        response("artist.getInfo", "A", None, fetched_at=day(day_offset))
        for day_offset in (100, 100.5)
    ]
    crawls = [crawl(), crawl("idle")]
    data_dir = write_tables(
        tmp_path / "input", crawl_runs=crawls, api_responses=responses
    )
    ledger_df = ingest_landing_tables(warehouse, data_dir).ledger_rows
    assert collect_sorted_tuples(ledger_df, "run_id", "elapsed_seconds") == [
        ("crawl", 43_200),
        ("idle", 0),
    ]
