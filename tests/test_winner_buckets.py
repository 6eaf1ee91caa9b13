"""Tests for bucketed streaming state, which avoids one Python call per artist."""

from tagflow.operators.cleaning import artists_clean
from tagflow.operators.quality import latest_measurements
from tagflow.streaming import catalogue, state
from tagflow.streaming.sources import replay_rows
from tests.comparison import assert_same_rows
from tests.rows import sighting, table, collect_sorted_tuples


def max_state_rows_updated(query):
    query.awaitTermination()
    return max(
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    )


def test_artists_in_same_bucket_are_deduplicated_independently(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(state, "STATE_BUCKETS", 3)
    first_batch = [sighting(f"é{i}", 2) for i in range(60)]
    for rows in (first_batch, [sighting(f"É{i}", i % 5) for i in range(30, 90)]):
        warehouse.log.append(table(spark, rows))
        query = catalogue.stream_artists_clean(
            warehouse.log.stream(), warehouse, lag=None
        )
        assert max_state_rows_updated(query) == 3
    assert_same_rows(warehouse.clean.read(), artists_clean(warehouse.log.read()))


def test_metrics_count_artists_not_buckets(spark, warehouse, monkeypatch):
    monkeypatch.setattr(state, "STATE_BUCKETS", 3)
    rows = [sighting(f"n{n}", listeners=1_000 if n % 4 else 10**6) for n in range(80)]
    stream_df = replay_rows(table(spark, rows).repartition(2))
    assert (
        max_state_rows_updated(catalogue.stream_metrics(stream_df, warehouse, lag=None))
        == 3
    )
    measurements = collect_sorted_tuples(
        latest_measurements(warehouse.measurements.read()), "metric_name", "value"
    )
    assert dict(measurements)["DMF_NICHE_RATE"] == 75
