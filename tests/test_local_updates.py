"""Test that incremental pair and embedding updates avoid rebuilds, scans and state reloads."""

import random
import time
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tagflow.operators import pair_repair
from tagflow.operators.cleaning import artists_clean
from tagflow.operators.cooccurrence import tag_co_occurrence
from tagflow.plans.embeddings import merge_embeddings
from tagflow.plans.refresh import refresh_derived, repair_pairs
from tagflow.schemas import STRING, columns
from tagflow.sources.stored import KeyedTable
from tagflow.sources.tables import create_literal_df
from tagflow.streaming import catalogue
from tagflow.streaming.hashes import BioHashLookup
from tagflow.streaming.sinks import StaleStateError
from tests.comparison import assert_same_rows
from tests.rows import day, sighting, table, collect_sorted_tuples
from tests.stops import stopped_at

HASHES_SCHEMA = columns(artist_name=STRING, bio_hash=STRING)


def test_only_changed_pairs_are_written(spark, warehouse):
    artists_by_pair = {"ab": "ABC", "cd": "DEF", "ef": "GH", "gh": "IJK", "ij": "L"}
    log = [
        sighting(name, 0, list(tags))
        for tags, names in artists_by_pair.items()
        for name in names
    ]
    refresh_derived(warehouse, table(spark, log))
    updates = [sighting("A", 1, list("aab")), sighting("D", 1, list("ef"))]
    warehouse.clean.merge(
        artists_clean(table(spark, [*updates, sighting("M", 1, list("ij"))]))
    )
    assert repair_pairs(warehouse) == 3
    assert collect_sorted_tuples(
        warehouse.pairs.changes(warehouse.pairs.last_batch())
    ) == [
        ("a", "b", 3, 4_000, 1_000.0, False),
        ("c", "d", 2, 2_000, 1_000.0, True),
        ("e", "f", 3, 3_000, 1_000.0, False),
    ]
    assert repair_pairs(warehouse) == 0
    warehouse.clean.replace(artists_clean(table(spark, log[:3])))
    assert repair_pairs(warehouse) == warehouse.pairs.read().count() == 1


def test_incremental_pair_repair_matches_full_rebuild(spark, warehouse, monkeypatch):
    rng = random.Random(0)

    def make_random_artists(count):
        rows = []
        for artist_id in rng.sample(range(80), count):
            tags = rng.choices([*"abcdefghijklmno", None], k=rng.randint(1, 5))
            name = f"{rng.choice('nN')}{artist_id}"
            rows.append(sighting(name, 0, tags, listeners=rng.randint(100, 10**12)))
        return table(spark, rows)

    refresh_derived(warehouse, make_random_artists(60))
    warehouse.clean.max_change_sets = 2
    monkeypatch.setattr(warehouse.pairs, "replace", None)
    for max_listed_tags in (pair_repair.MAX_LISTED_TAGS, 1):
        monkeypatch.setattr(pair_repair, "MAX_LISTED_TAGS", max_listed_tags)
        for _ in range(2):
            delete_condition = col("listeners") % 4 == 0
            warehouse.clean.merge(
                artists_clean(make_random_artists(15)), deleted=delete_condition
            )
        assert repair_pairs(warehouse)
        assert_same_rows(
            warehouse.pairs.read(), tag_co_occurrence(warehouse.clean.read())
        )


def test_hash_lookup_reflects_overwrites_upserts_and_deletes(spark, tmp_path):
    keyed_table = KeyedTable(
        spark,
        str(tmp_path / "table"),
        HASHES_SCHEMA,
        ["artist_name"],
        max_change_sets=2,
    )

    def make_hashes_df(**hashes):
        return create_literal_df(spark, list(hashes.items()), HASHES_SCHEMA)

    lookup = BioHashLookup(keyed_table, str(tmp_path / "state"))
    names_df = make_hashes_df(a="", b="", c="", d="")
    assert lookup.look_up(names_df).isEmpty()
    keyed_table.replace(make_hashes_df(a="1", b="1", c=None, unasked="1"))
    assert collect_sorted_tuples(lookup.look_up(names_df)) == [
        ("a", "1"),
        ("b", "1"),
        ("c", None),
    ]
    keyed_table.merge(make_hashes_df(a="3", d="3"))
    keyed_table.merge(make_hashes_df(a="2"))
    keyed_table.merge(make_hashes_df(b=None), deleted=lit(True))
    assert collect_sorted_tuples(lookup.look_up(names_df)) == [
        ("a", "2"),
        ("c", None),
        ("d", "3"),
    ]

    lookup.stream.stop()
    with pytest.raises(StaleStateError):
        lookup.look_up(names_df)
    lookup = BioHashLookup(keyed_table, str(tmp_path / "state"))
    keyed_table.replace(make_hashes_df(b="4", unasked="4"))
    with stopped_at(lookup.stream, "drain"):
        lookup.look_up(make_hashes_df(unasked=""))
    assert collect_sorted_tuples(lookup.look_up(names_df)) == [("b", "4")]
    lookup.stream.stop()


def test_batch_of_1000_bios_does_not_scan_embeddings_table(spark, warehouse):
    def append_bios(day_offset, bios):
        rows = [
            sighting(f"n{n}", day_offset, bio_summary=bio) for n, bio in enumerate(bios)
        ]
        warehouse.log.append(table(spark, rows))

    def run_merge_stream(day_offset):
        stream_df = warehouse.log.stream()
        query = catalogue.stream_embedding_merge(
            stream_df, warehouse, None, clock=lambda: day(day_offset)
        )
        query.awaitTermination()

    append_bios(1, ["old"] * 1_000)
    merge_embeddings(warehouse.embeddings, artists_clean(warehouse.log.read()), day(0))
    run_merge_stream(1)
    files = Path(warehouse.embeddings.folder.path).rglob("*.parquet")
    backups = {path: path.read_bytes() for path in files}
    for path in backups:
        path.write_bytes(b"damaged on purpose, so that any read fails")
    append_bios(2, ["old"] * 990 + ["new"] * 15)
    run_merge_stream(2)
    for path, contents in backups.items():
        path.write_bytes(contents)
    counts_df = warehouse.embeddings.read().groupBy("embedded_at").count()
    assert dict(collect_sorted_tuples(counts_df)) == {day(0): 990, day(2): 15}


def test_pair_totals_query_is_reused_across_batches_and_stops_with_parent(
    spark, warehouse
):
    def get_new_run_ids():
        return {query.runId for query in spark.streams.active} - existing_run_ids

    existing_run_ids = {query.runId for query in spark.streams.active}
    run_ids_by_batch = []
    query = catalogue.stream_tag_co_occurrence(
        warehouse.log.stream(), warehouse, "0.1 seconds"
    )
    try:
        for names in ("abc", "de"):
            warehouse.log.append(
                table(spark, [sighting(n, 0, ["x", "y"]) for n in names])
            )
            query.processAllAvailable()
            query.processAllAvailable()
            run_ids_by_batch.append(get_new_run_ids())
    finally:
        query.stop()
    assert collect_sorted_tuples(warehouse.pairs.read(), "artist_count") == [(5,)]
    assert len(run_ids_by_batch[0]) == 2 and run_ids_by_batch[0] == run_ids_by_batch[1]
    deadline = time.monotonic() + 30
    while get_new_run_ids() and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not get_new_run_ids()
