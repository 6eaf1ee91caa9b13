"""Tests for verifying and repairing derived tables against the log, using synthetic corruption."""

from datetime import timedelta

import pytest

from tagflow.plans.refresh import pairs_batch_name, refresh_derived, repair_pairs
from tagflow.plans.verification import TableInUseError, repair_derived, verify_derived
from tagflow.plans.warehouse import CLEAN, PAIRS
from tagflow.streaming.follower import LogFollower
from tests.rows import collect_dicts, sighting, table, collect_sorted_tuples
from tests.stops import stopped_after_writes

LOG = [sighting(name, tags=["x", "y", "z"]) for name in "abcdef"]


@pytest.fixture
def log(spark, warehouse):
    warehouse.log.append(table(spark, LOG))
    return warehouse.log.read()


def collect_derived_tables(warehouse):
    return [
        collect_sorted_tuples(stored_table.read())
        for stored_table in warehouse.derived.values()
    ]


def test_detects_all_discrepancy_types_and_rewrites_only_affected_rows(
    spark, warehouse, log
):
    refresh_derived(warehouse, log)
    expected = collect_derived_tables(warehouse)
    clean = warehouse.clean
    pairs = warehouse.pairs
    _, b, c, d, e, f = collect_dicts(clean.read().orderBy("artist_name"))
    wrong_ts_row = {**c, "run_ts": c["run_ts"] + timedelta(microseconds=1)}
    extra_row = {**f, "artist_name": "g"}
    corrupted_rows = [
        b,
        b,
        wrong_ts_row,
        {**d, "mbid": None},
        e,
        f,
        extra_row,
        extra_row,
    ]
    clean.replace(table(spark, corrupted_rows, clean.schema))
    pairs.replace(pairs.read().filter("tag_a = 'x'"))

    assert collect_sorted_tuples(verify_derived(warehouse, log)) == [
        (CLEAN, ["A"], "missing"),
        (CLEAN, ["B"], "repeated"),
        (CLEAN, ["C"], "outdated"),
        (CLEAN, ["D"], "outdated"),
        (CLEAN, ["G"], "surplus"),
        (PAIRS, ["y", "z"], "missing"),
    ]
    with stopped_after_writes():
        repair_derived(warehouse, log)
    assert repair_derived(warehouse, log) == {CLEAN: 0, PAIRS: 1}
    assert collect_derived_tables(warehouse) == expected
    assert [
        stored_table.changes(stored_table.last_batch()).count()
        for stored_table in (clean, pairs)
    ] == [5, 1]


def test_repaired_artist_is_not_double_counted_in_pairs(warehouse, log):
    refresh_derived(warehouse, log)
    expected = collect_derived_tables(warehouse)
    clean = warehouse.clean
    pairs = warehouse.pairs
    clean.replace(clean.read().filter("artist_name <> 'a'"))
    pairs.replace(pairs.read(), pairs_batch_name(clean.version()))
    assert repair_derived(warehouse, log) == {CLEAN: 1, PAIRS: 0}
    repair_pairs(warehouse)
    assert collect_derived_tables(warehouse) == expected


def test_stream_retains_table_ownership_while_active_and_after_noop_repair(
    warehouse, log
):
    stream = LogFollower(warehouse, measure=False).follow("1 second")
    try:
        stream.processAllAvailable()
        assert verify_derived(warehouse, log).isEmpty()
        with pytest.raises(TableInUseError):
            repair_derived(warehouse, log)
    finally:
        stream.stop()
    assert repair_derived(warehouse, log) == {CLEAN: 0, PAIRS: 0}
    assert all(LogFollower.keeping(warehouse, name) for name in warehouse.derived)
