"""Tests for the command-line interface."""

import pytest

from tagflow import cli
from tagflow.config import EMBEDDING_DIMS
from tagflow.plans.embeddings import EncoderMismatch
from tests.rows import day, sighting, table, write_tables


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args):
        return cli.main([str(arg) for arg in args]), capsys.readouterr().out

    return run_cli


def test_lists_every_query_with_its_description(run):
    lines = run("list")[1].splitlines()
    assert len(lines) == len(cli.discover_queries()) and all(
        line.endswith(".") for line in lines
    )


def test_query_writes_output_but_never_overwrites(spark, run, odd_dir, tmp_path):
    args = (
        "query",
        "recent_metrics",
        "--data",
        odd_dir,
        "--output",
        tmp_path / "result",
    )
    run(*args)
    assert spark.read.parquet(str(tmp_path / "result")).count() == 20
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run(*args)


def test_jobs_share_location_and_failed_quality_gate_sets_exit_code(run, tmp_path):
    data_dir = write_tables(
        tmp_path / "input",
        artists_raw=[sighting("A", bio_summary="loud")],
        run_ledger=[{"run_id": "r", "run_ts": day(0), "status": "success"}],
        staged_artists=[{"staged_id": 1}],
        crawl_runs=[],
        api_responses=[],
    )
    data = ("--data", data_dir)
    location = ("--location", tmp_path / "stored")
    assert run("nightly", *data, *location, "--clock", "2025-01-02T00:00:01")[0] == 1
    assert run("nightly", *data, *location, "--clock", "2025-01-02")[0] == 0
    assert run("embed", *location) == (0, "embedded 1 biographies\n")
    assert run("append", *data, *location) == (0, "appended 0 rows, discarded 1\n")


def other_encoder(texts):
    return [[1.0] * EMBEDDING_DIMS for _ in texts]


def test_maintenance_commands_operate_on_stored_tables(
    spark, run, warehouse, tmp_path, monkeypatch
):
    rows = [sighting("A", bio_summary="loud"), sighting("B", run_id="bad")]
    warehouse.log.append(table(spark, rows), "first")
    monkeypatch.setattr("tagflow.sources.stored._written", {})
    location = ("--location", warehouse.location)
    run("refresh", *location)
    assert warehouse.clean.read().count() == 2
    run("retract", *location, "--runs", "bad")
    superseded_path = (
        f"{warehouse.log.folder.path}/entry=0000000001_append_first/run_date=2025-01-01"
    )
    assert run("superseded", *location)[1] == f"{superseded_path}\n"
    run("stream", "derived", *location, "--once")
    data = ("--data", write_tables(tmp_path / "input", api_responses=[]))
    assert run("merge", *data, *location) == (0, "stored 1 artists\n")
    run("embed", *location, "--missing-only")
    assert (
        "candidate"
        in run("evaluate", *location, "--encoder", f"{__name__}:other_encoder")[1]
    )
    run("migrate", *location, "--encoder", f"{__name__}:other_encoder")
    with pytest.raises(EncoderMismatch, match="other_encoder"):
        run("embed", *location)


def test_quarantined_runs_are_listed_until_they_are_restored(spark, run, warehouse):
    warehouse.log.append(
        table(spark, [sighting("A", run_id="one"), sighting("B", run_id="two")])
    )
    location = ("--location", warehouse.location)
    run("retract", *location, "--runs", "one", "two")
    run("restore", *location, "--runs", "two")
    assert run("quarantine", *location)[1] == "one: 1 rows\n"
    assert warehouse.log.read().count() == 1


def test_commands_manage_roles_and_policies(run, warehouse):
    location = ("--location", warehouse.location)
    run("grant", "ann", "bo", "--role", "EDITOR", *location)
    run("revoke", "bo", *location)
    rule = ("--rule", "{0} > 9", "--columns", "listeners")
    run("attach", "artists_clean", "large", *rule, *location)
    run("detach", "tag_co_occurrence", "pair_visibility", *location)
    assert (
        run("access", *location)[1]
        == "ann: EDITOR\nartists_clean, large: `listeners` > 9\n"
    )


def test_commands_verify_tables_and_preview_policies(spark, run, warehouse):
    warehouse.log.append(table(spark, [sighting("A", bio_summary="loud")]))
    location = ("--location", warehouse.location)
    assert run("verify", *location) == (1, "artists_clean: 1 missing\n")
    run("mend", *location)
    assert run("verify", *location) == (0, "")
    dry_run_output = run(
        "attach", "artists_clean", "none", "--rule", "false", "--dry-run", *location
    )[1]
    assert "artists_clean, none, no role: hides 1 of 1 rows" in dry_run_output
    assert run("hidden", *location, "--roles", "EDITOR")[1].startswith(
        "tag_co_occurrence"
    )
    run("embed", *location)
    assert run("adopt", *location) == (0, "reproduced: 1\n")
