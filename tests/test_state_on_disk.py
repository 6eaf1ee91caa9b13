"""Test that pair totals are stored off-heap in RocksDB when no state store is configured."""

from pathlib import Path

from tagflow.plans.warehouse import Warehouse
from tagflow.streaming.follower import LogFollower
from tagflow.streaming.sinks import state_on_disk
from tests.rows import sighting, table, collect_sorted_tuples

PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def test_pair_totals_use_rocksdb_and_session_config_is_restored(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset(PROVIDER_CONF)
    warehouse = Warehouse(session, str(tmp_path))
    for names in ("ab", "cd"):
        warehouse.log.append(
            table(session, [sighting(name, 0, ["x", "y"]) for name in names])
        )
        LogFollower(warehouse, measure=False).catch_up()
    assert collect_sorted_tuples(warehouse.pairs.read(), "artist_count") == [(4,)]
    [offsets_file] = Path(warehouse.state_path("followers")).glob(
        "*/pair_totals/offsets/1"
    )
    assert "RocksDBStateStoreProvider" in offsets_file.read_text()
    assert session.conf.get(PROVIDER_CONF, None) is None


def test_configured_state_store_provider_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(PROVIDER_CONF, "another")
    with state_on_disk(session):
        assert session.conf.get(PROVIDER_CONF) == "another"
