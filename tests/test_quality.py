"""Tests for data quality metrics on invalid data and for each quality gate outcome."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tagflow.operators import gates
from tagflow.operators.quality import (
    CLEAN_TABLE,
    LOG_TABLE,
    STANDARD_METRICS,
    Metric,
    as_expected,
    measure_tables,
)
from tagflow.queries import quality
from tagflow.schemas import ARTISTS_CLEAN, METRIC_RESULTS, RUN_LEDGER
from tests.rows import day, sighting, table, collect_sorted_tuples


def measured(spark, log_rows, clean_rows, attached=STANDARD_METRICS):
    tables = {
        LOG_TABLE: table(spark, log_rows),
        CLEAN_TABLE: table(spark, clean_rows, ARTISTS_CLEAN),
    }
    results_df = measure_tables(tables, day(0), attached)
    return collect_sorted_tuples(
        results_df.select("metric_name", "value", as_expected(attached))
    )


def reading(
    value, day_offset, metric="DMF_DUPLICATE_ARTISTS", table_name="ARTISTS_CLEAN"
):
    return dict(zip(METRIC_RESULTS.names, (metric, table_name, value, day(day_offset))))


def test_metrics_detect_data_quality_issues(spark):
    dirty_values = [
        ("a", 0, "refresh"),
        ("A", 0, "chart_seed"),
        ("A", None, "refresh"),
        ("b", 0, None),
    ]
    clean_rows = [
        {
            "artist_name": name,
            "tag_count": count,
            "source": source,
            "popularity_tier": "niche",
        }
        for name, count, source in dirty_values
    ]
    log_rows = [sighting(name) for name in (None, "", " ", " ", "\t")]
    assert measured(spark, log_rows, [*clean_rows, {"artist_name": "c"}]) == [
        ("DMF_DUPLICATE_ARTISTS", 1, False),
        ("DMF_NICHE_RATE", 80, False),
        ("DMF_NULL_ARTIST_NAME", 4, False),
        ("DMF_UNTAGGED_NON_SEEDS", 1, False),
    ]


def test_rate_metric_is_null_for_empty_table(spark):
    outcomes = [row[1:] for row in measured(spark, [], [])]
    assert outcomes == [(0, True), (None, None), (0, True), (0, True)]


def test_custom_metric_can_be_attached(spark):
    gap_metric = Metric(
        "GAP", lambda high, low: F.max(high - low), expected=lambda value: value < 1_000
    )
    attached = [gap_metric.on(LOG_TABLE, "listeners", "playcount")]
    assert measured(spark, [sighting("a")], [], attached=attached) == [
        ("GAP", 999, True)
    ]


@pytest.mark.parametrize(
    ("history", "verdict"),
    [
        ([reading(2.0, 1, table_name="artists_clean")], ("warn", "no_results", None)),
        ([reading(0.0, 1), reading(2.0, 2)], ("fail", "duplicates", 2)),
        ([reading(2.0, 1), reading(0.0, 2)], ("pass", "no_duplicates", 0)),
        ([reading(2.0, 1), reading(None, 2)], ("pass", "no_duplicates", None)),
        (
            [reading(2.0, 1), *[reading(9.0, 2, "OTHER")] * 19],
            ("fail", "duplicates", 2),
        ),
        (
            [reading(2.0, 1), *[reading(9.0, 2, "OTHER")] * 20],
            ("pass", "not_measured", None),
        ),
    ],
)
def test_duplicate_gate(spark, history, verdict):
    result_df = gates.duplicate_gate(table(spark, history, METRIC_RESULTS))
    assert collect_sorted_tuples(result_df, "status", "reason", "value") == [verdict]


def test_duplicate_gate_warns_on_missing_metric_history(spark, tmp_path):
    assert collect_sorted_tuples(
        quality.duplicate_gate(spark, str(tmp_path)), "status"
    ) == [("warn",)]


def test_freshness_gate_requires_success_within_one_day(spark):
    runs = [
        {"run_id": "a", "run_ts": day(0), "status": "success"},
        {"run_id": "b", "run_ts": day(0.5), "status": "empty"},
    ]
    check_times = [day(1), day(1) + timedelta(microseconds=1)]
    results_df = gates.freshness_gate(table(spark, runs, RUN_LEDGER), check_times)
    reasons = dict(collect_sorted_tuples(results_df, "checked_at", "reason"))
    assert [reasons[check_time] for check_time in check_times] == [
        "fresh",
        "no_recent_success",
    ]
    no_runs_result_df = gates.freshness_gate(
        table(spark, [], RUN_LEDGER), check_times[:1]
    )
    assert collect_sorted_tuples(no_runs_result_df, "status", "reason") == [
        ("fail", "empty_ledger")
    ]


def test_hard_bounds_fail_and_soft_bounds_warn(spark):
    rules = {
        "exact": gates.RowCountRule(3, 3, 3, 3),
        "few": gates.RowCountRule(minimum=4, soft_minimum=5),
        "many": gates.RowCountRule(maximum=3, soft_maximum=2),
    }
    profile_df = gates.profile_tables(
        dict.fromkeys([*rules, "other"], spark.range(3)), rules
    )
    statuses = [
        status
        for _, status in collect_sorted_tuples(profile_df, "table_name", "status")
    ]
    assert statuses == ["pass", "fail", "warn", "no_rule"]
