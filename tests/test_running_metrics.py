"""Test that incrementally updated metrics match a full recomputation."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tagflow.operators.quality import (
    CLEAN_TABLE,
    LOG_TABLE,
    STANDARD_METRICS,
    Metric,
    latest_measurements,
)
from tagflow.plans.refresh import refresh_clean
from tagflow.plans.warehouse import CLEAN
from tagflow.streaming.follower import LogFollower
from tests.rows import sighting, table, collect_sorted_tuples

CUSTOM_METRICS = (
    Metric("AUDIENCE", F.sum, additive=True).on(CLEAN_TABLE, "listeners"),
    Metric("LARGEST", F.max).on(CLEAN_TABLE, "listeners"),
    Metric("LOGGED", count, additive=True).on(LOG_TABLE, "mbid"),
)
FEW, MANY = 200, 5_000_000


def artist(name, day_offset, listeners, tags=("a",)):
    return sighting(name, day_offset, list(tags), listeners=listeners)


def append_and_get_metrics(warehouse, rows, own=CUSTOM_METRICS):
    """Append and process `rows`, then return the niche rate and each metric value in `own`."""
    warehouse.metrics = [*STANDARD_METRICS, *own]
    warehouse.log.append(table(warehouse.spark, rows))
    LogFollower(warehouse, [CLEAN]).catch_up()
    latest_df = latest_measurements(warehouse.measurements.read())
    values = dict(collect_sorted_tuples(latest_df, "metric_name", "value"))
    assert values["DMF_DUPLICATE_ARTISTS"] == values["DMF_UNTAGGED_NON_SEEDS"] == 0
    return values["DMF_NICHE_RATE"], *(
        values[attachment.metric.name] for attachment in own
    )


def test_replaced_rows_are_subtracted_once(warehouse):
    first_batch = [artist(f"n{i}", 1, FEW) for i in range(41)]
    assert append_and_get_metrics(warehouse, first_batch) == (100, 41 * FEW, FEW, 41)
    second_batch = [artist("N0", 2, MANY), artist("n1", 2, FEW, tags=())]
    for log_count in (43, 45):
        assert append_and_get_metrics(warehouse, second_batch) == (
            97.5,
            39 * FEW + MANY,
            MANY,
            log_count,
        )


def test_metrics_are_recomputed_after_another_job_overwrites_table(warehouse):
    assert append_and_get_metrics(warehouse, [artist("gone", 1, FEW)]) == (
        100,
        FEW,
        FEW,
        1,
    )
    unprocessed_rows = [artist("big", 1, MANY), artist("gone", 2, FEW, tags=())]
    warehouse.log.append(table(warehouse.spark, unprocessed_rows))
    refresh_clean(warehouse, warehouse.log.read())
    assert append_and_get_metrics(warehouse, [artist("small", 2, FEW)]) == (
        50,
        FEW + MANY,
        MANY,
        4,
    )


def test_newly_attached_metric_includes_existing_rows(warehouse):
    assert append_and_get_metrics(warehouse, [artist("small", 1, FEW)], own=()) == (
        100,
    )
    assert append_and_get_metrics(warehouse, [artist("big", 2, MANY)]) == (
        50,
        FEW + MANY,
        MANY,
        2,
    )
