"""Compare data skew helpers with standard joins and windows, and check physical plans."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_trunc,
    floor,
    lag,
    lead,
    lit,
    nullif,
    pmod,
    row_number,
    struct,
    timestamp_seconds,
    when,
)

from tagflow.cli import discover_queries
from tagflow.operators import skew
from tagflow.operators.cooccurrence import tag_co_occurrence
from tagflow.operators.series import Series
from tagflow.queries import tags
from tagflow.queries.common import read_tagged
from tests.comparison import assert_same_rows


def time_ordered_window():
    return Window.partitionBy("key").orderBy("time")


@pytest.fixture(scope="module")
def events(spark):
    """Return events a few minutes apart, with half of them sharing one hot key."""
    return spark.range(600).select(
        "id",
        when(col("id") % 2 == 0, 0).otherwise(col("id") % 41).alias("key"),
        timestamp_seconds(col("id") * 200 - 9_000).alias("time"),
        nullif(pmod(F.hash("id"), lit(7)) > 1, lit(False)).alias("state"),
    )


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(events, how, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SALTED_KEYS", 3)
    key_counts_df = events.groupBy("key").count().filter("key != 5")
    joined_df = skew.salted_join(
        events,
        key_counts_df,
        ["key"],
        weight="count",
        spread_by="id",
        how=how,
        rows_per_salt=4,
    )
    assert_same_rows(joined_df, events.join(key_counts_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_auto_salted_join_matches_unsalted_join(events, how):
    lookup_df = events.filter("id < 12").select("key", col("id").alias("partner"))
    joined_df = skew.auto_salted_join(
        events, lookup_df, ["key"], spread_by="id", how=how, rows_per_salt=4
    )
    assert_same_rows(joined_df, events.join(lookup_df, "key", how))


def test_hot_key_is_distributed_evenly_across_salts(events):
    hot_keys = skew.HotKeys.of(
        events.groupBy("key").count(), ["key"], "count", rows_per_salt=30
    )
    max_bucket_size = (
        hot_keys.deal(events, "id")
        .groupBy("key", "_salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_bucket_size < 60


def test_prefilter_is_skipped_above_broadcast_limit(spark, events):
    keys_df, key = spark.range(1, 3), col("key")
    assert_same_rows(
        skew.prefilter(events, key, keys_df, 2), events.filter("key IN (1, 2)")
    )
    assert skew.prefilter(events, key, keys_df, skew.MAX_BROADCAST_KEYS + 1) is events


def test_series_is_short_only_with_few_distinct_timestamps(events):
    assert not Series.drawn_from(events, ["key"], "time").short
    daily_df = events.withColumn("time", date_trunc("day", "time"))
    assert Series.drawn_from(daily_df, ["key"], "time").short


@pytest.mark.parametrize("short", [False, True])
def test_with_previous_matches_lag_across_hour_boundaries(events, short):
    expected_df = events.withColumn(
        "previous", lag(struct("time", "id")).over(time_ordered_window())
    )
    actual_df = Series(["key"], "time", short).with_previous(events, "id")
    assert_same_rows(
        *(df.select("time", "previous.id") for df in (actual_df, expected_df))
    )


@pytest.mark.parametrize("short", [False, True])
def test_consecutive_state_runs_are_numbered_across_hour_boundaries(events, short):
    state = struct("state")
    state_changed = (~state.eqNullSafe(lag(state).over(time_ordered_window()))).cast(
        "int"
    )
    expected_df = events.withColumn("starts", state_changed).select(
        *events.columns,
        F.sum("starts").over(time_ordered_window()).alias("stretch_no"),
        lead("time").over(time_ordered_window()).alias("next_time"),
    )
    assert_same_rows(
        Series(["key"], "time", short).number_stretches(events, "state"), expected_df
    )


def test_running_total_continues_across_buckets(events):
    bucket = floor(col("id") / 50)
    value = col("id")
    totals_df = skew.running_total(
        events, ["key"], ["time"], bucket=bucket, value=value, name="sum"
    )
    assert_same_rows(
        totals_df, events.withColumn("sum", F.sum("id").over(time_ordered_window()))
    )


def test_rows_are_numbered_per_group(events):
    expected_df = events.withColumn(
        "n", row_number().over(time_ordered_window()).cast("bigint")
    )
    assert_same_rows(skew.number_rows(events, ["key"], "time", "n"), expected_df)


def test_co_occurrence_plan_has_no_join_python_udf_or_bio_column(spark, odd_dir):
    plan = get_physical_plan(tag_co_occurrence(read_tagged(spark, odd_dir)))
    assert "partial_max" in plan and plan.count("FileScan") == 1
    assert not any(term in plan for term in ("Join", "Python", "bio_summary", "Window"))


def test_top_artists_limit_is_applied_before_shuffle(spark, odd_dir):
    assert "100, Partial" in get_physical_plan(tags.top_artists_per_tag(spark, odd_dir))


@pytest.mark.parametrize(
    "name",
    ["freshness_gate", "gate_history", "monthly_clean_snapshots", "similar_artists"],
)
def test_plan_avoids_cross_join_used_by_reference_sql(spark, odd_dir, name):
    plan = get_physical_plan(discover_queries()[name](spark, odd_dir))
    assert "Cartesian" not in plan and "NestedLoop" not in plan
