"""Tests for input reads, table storage and deployment."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, raise_error

from tagflow.plans.deploy import Deployment
from tagflow.plans.refresh import refresh_derived
from tagflow.plans.warehouse import Warehouse
from tagflow.schemas import LONG, STRING, SchemaMismatchError, columns
from tagflow.sources.scratch import get_checkpoint_folder, write_scratch
from tagflow.sources.stored import AppendLog, KeyedTable
from tagflow.sources.tables import scan_table
from tagflow.streaming.follower import LogFollower
from tests.comparison import assert_same_rows
from tests.rows import sighting, table, collect_sorted_tuples, write_tables

SCHEMA = columns(name=STRING, value=LONG)


def rows(spark, **values):
    return table(
        spark,
        [{"name": name, "value": value} for name, value in values.items()],
        SCHEMA,
    )


def with_failing_column(df):
    return df.withColumn("value", raise_error("made-up failure").cast("bigint"))


def test_missing_column_or_type_mismatch_is_rejected(spark, tmp_path):
    invalid_df = (
        table(spark, [sighting("A")]).drop("mbid").withColumn("listeners", lit("many"))
    )
    invalid_df.write.parquet(str(tmp_path / "artists_raw.parquet"))
    with pytest.raises(
        SchemaMismatchError, match="mbid .* missing; listeners .* string"
    ):
        scan_table(spark, str(tmp_path), "artists_raw", missing_ok=True)


def test_missing_table_is_empty_only_with_missing_ok(spark, tmp_path):
    assert scan_table(spark, str(tmp_path), "artists_raw", missing_ok=True).isEmpty()
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        scan_table(spark, str(tmp_path), "artists_raw")


def test_scratch_tables_are_written_to_checkpoint_folder(spark):
    scratch = write_scratch(spark.range(5), largest=F.max("id"))
    assert scratch.folder.path.startswith(get_checkpoint_folder(spark).path)
    assert (scratch.count, scratch.measured) == (5, {"largest": 4})


def test_log_append_is_idempotent_and_atomic(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path / "log"), SCHEMA)
    assert log.append(rows(spark, a=1), "first") == 1
    assert log.append(rows(spark, b=2), "first") == 0
    with pytest.raises(Exception, match="made-up failure"):
        log.append(with_failing_column(rows(spark, c=3)), "second")
    assert log.append(rows(spark, c=3), "second") == 1
    with pytest.raises(ValueError, match="folder name"):
        log.append(rows(spark, d=4), "../elsewhere")
    assert collect_sorted_tuples(log.read()) == [("a", 1), ("c", 3)]
    assert collect_sorted_tuples(spark.read.parquet(log.folder.path), "name") == [
        ("a",),
        ("c",),
    ]


def test_merges_upsert_and_delete_across_compactions(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path / "t"), SCHEMA, ["upper(name)"], max_change_sets=3
    )
    batches = [
        {"a": 1, "b": 1, "c": None},
        {"A": 2, "c": 2},
        {"a": None, "b": 3},
        {"a": 4},
        {},
        {"c": None},
    ]
    expected = {}
    for batch_id, batch in enumerate(batches):
        previous_rows = sorted(expected.values())
        keyed_table.merge(rows(spark, **batch), str(batch_id), deleted=isnull("value"))
        expected |= {name.upper(): (name, value) for name, value in batch.items()}
        expected = {key: row for key, row in expected.items() if row[1] is not None}
        assert keyed_table.merge(rows(spark, **batch), str(batch_id)) == 0
        assert collect_sorted_tuples(keyed_table.read()) == sorted(expected.values())
        assert (
            collect_sorted_tuples(keyed_table.read(before=str(batch_id)))
            == previous_rows
        )


def test_failed_or_rejected_write_leaves_table_unchanged(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ["name"])
    keyed_table.replace(rows(spark, a=1))
    with pytest.raises(Exception, match="made-up failure"):
        keyed_table.replace(with_failing_column(rows(spark, b=2)))
    with pytest.raises(ValueError, match="name must not be null"):
        keyed_table.merge(table(spark, [{"value": 2}], SCHEMA))
    assert collect_sorted_tuples(keyed_table.read()) == [("a", 1)]


def test_cleanup_removes_only_versions_written_by_current_run(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "t")
    KeyedTable(spark, path, SCHEMA, ["name"]).replace(rows(spark, a=0), "earlier-run")
    monkeypatch.setattr("tagflow.sources.stored._written", {})
    for batch_id in "vwxyz":
        keyed_table = KeyedTable(spark, path, SCHEMA, ["name"])
        keyed_table.replace(rows(spark, a=1), batch_id)
    assert keyed_table.batches() == ["earlier-run", "y", "z"]
    assert len(os.listdir(path)) == 3
    assert keyed_table.superseded_paths() == [f"{path}/{min(os.listdir(path))}"]


def test_small_merges_do_not_rewrite_base_files(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ["name"])
    expected = {f"n{i}": 0 for i in range(50)}
    keyed_table.replace(rows(spark, **expected), properties={"made_by": "hand"})
    base_files = set(keyed_table.read().inputFiles())
    for batch in {"n1": 1}, {"n2": None}, {"n1": 2}, {"new": 3}:
        keyed_table.merge(rows(spark, **batch), deleted=isnull("value"))
        expected |= batch
    assert base_files < set(keyed_table.read().inputFiles())
    assert keyed_table.properties() == {"made_by": "hand"}
    assert dict(collect_sorted_tuples(keyed_table.read())) == {
        k: v for k, v in expected.items() if v is not None
    }


def test_redeploy_preserves_base_tables_and_rebuilds_derived_tables(
    spark, warehouse, tmp_path
):
    log_rows = [sighting(name, tags=["a", "b"]) for name in "xyz"]
    deployment = Deployment(warehouse, prefix="twice_")
    deployment.deploy(write_tables(tmp_path / "input", artists_raw=log_rows[:2]))
    warehouse.log.append(table(spark, log_rows[2:]))
    deployment.deploy()

    first_columns_df = deployment.describe().filter("column_no = 1")
    assert collect_sorted_tuples(
        first_columns_df, "layer", "table_name", "column_name", "row_count"
    ) == [
        ("analytics", "artist_embeddings", "artist_name", 0),
        ("analytics", "artists_clean", "artist_name", 3),
        ("analytics", "tag_co_occurrence", "tag_a", 1),
        ("raw", "artists_raw", "run_id", 3),
        ("raw", "run_ledger", "run_id", 0),
    ]
    assert spark.table("twice_analytics.tag_co_occurrence").isEmpty()
    for role, visible_count in {"ACCOUNTADMIN": 1, "ANALYST": 0}.items():
        warehouse.access.grant(role, warehouse.access.own_name)
        assert spark.table("twice_analytics.tag_co_occurrence").count() == visible_count
    properties = dict(
        collect_sorted_tuples(
            spark.sql("SHOW TBLPROPERTIES twice_analytics.artists_clean")
        )
    )
    assert properties["tagflow.metric.DMF_UNTAGGED_NON_SEEDS"] == "tag_count,source"


def test_sql_reads_reflect_writes_after_deployment(spark, warehouse):
    Deployment(warehouse, prefix="live_").deploy()
    warehouse.access.grant("ACCOUNTADMIN", warehouse.access.own_name)
    reopened_warehouse = Warehouse(spark, warehouse.location)
    for expected_count, name in enumerate("wxyz", start=1):
        reopened_warehouse.log.append(table(spark, [sighting(name, tags=["a", "b"])]))
        refresh_derived(reopened_warehouse, reopened_warehouse.log.read())
        for table_name in ("live_raw.artists_raw", "live_analytics.artists_clean"):
            assert spark.table(table_name).count() == expected_count
    for batch in [sighting("W", 1, [])], [
        sighting("X", 1, ["a", "b"], listeners=5_000)
    ]:
        reopened_warehouse.log.append(table(spark, batch))
        LogFollower(reopened_warehouse).catch_up()
    assert_same_rows(
        spark.table("live_analytics.artists_clean"), reopened_warehouse.clean.read()
    )
    assert collect_sorted_tuples(
        spark.table("live_analytics.tag_co_occurrence"), "total_listeners"
    ) == [(7_000,)]


def test_deploy_fails_on_schema_mismatch_without_data_loss(spark, warehouse):
    existing_log = AppendLog(spark, warehouse.log.folder.path, SCHEMA)
    existing_log.append(rows(spark, a=1))
    with pytest.raises(SchemaMismatchError):
        Deployment(warehouse, prefix="clash_").deploy()
    assert collect_sorted_tuples(existing_log.read()) == [("a", 1)]
