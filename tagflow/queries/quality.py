"""Data quality metrics and the quality gates that evaluate them."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tagflow.operators import gates, quality
from tagflow.plans.refresh import record_metrics
from tagflow.queries.catalogue import ARTISTS_CLEAN_SQL, RANKED_LOG_SQL
from tagflow.queries.common import (
    AS_OF,
    AS_OF_SQL,
    create_temp_warehouse,
    read_clean,
    read_log,
)
from tagflow.sources.tables import scan_table

FRESHNESS_CLOCKS = (
    datetime(2025, 6, 29, 6, tzinfo=UTC),
    datetime(2025, 6, 30, 2, tzinfo=UTC),
    datetime(2025, 6, 30, 2, 0, 1, tzinfo=UTC),
)


def _read_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "metric_results", missing_ok=True)


def _percent_sql(condition: str) -> str:
    return (
        f"floor(1000 * count(*) FILTER ({condition}) / nullif(count(*), 0) + 0.5) / 10"
    )


def quality_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute and record the data quality metrics for the log and the clean table."""
    log = read_log(spark, data_dir)
    clean = read_clean(spark, data_dir)
    return record_metrics(create_temp_warehouse(spark, data_dir), log, clean, as_of)


QUALITY_METRICS_SQL = f"""
WITH clean AS ({ARTISTS_CLEAN_SQL}), measured (metric_name, table_name, value) AS (
    SELECT 'DMF_NULL_ARTIST_NAME', 'ARTISTS_RAW', count(*)::DOUBLE FROM artists_raw
    WHERE coalesce(trim(artist_name, ' '), '') = ''
    UNION ALL SELECT 'DMF_DUPLICATE_ARTISTS', 'ARTISTS_CLEAN', count(*)
    FROM (SELECT count(*) AS copies FROM clean GROUP BY upper(artist_name)) WHERE copies > 1
    UNION ALL SELECT 'DMF_UNTAGGED_NON_SEEDS', 'ARTISTS_CLEAN',
                     count(*) FILTER (tag_count = 0 AND source <> 'chart_seed') FROM clean
    UNION ALL SELECT 'DMF_NICHE_RATE', 'ARTISTS_CLEAN',
                     {_percent_sql("popularity_tier = 'niche'")} FROM clean)
SELECT *, {AS_OF_SQL} AS measurement_time,
       if(metric_name = 'DMF_NICHE_RATE', value < 80, value = 0) AS as_expected
FROM measured"""


def quality_metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four metrics on each run's raw rows to find runs that introduced bad data."""
    return quality.quality_metrics_by_run(read_log(spark, data_dir))


QUALITY_METRICS_BY_RUN_SQL = f"""
SELECT run_id, count(*) AS row_count,
       count(*) FILTER (coalesce(trim(artist_name, ' '), '') = '') AS blank_names,
       count(*) FILTER (copy_no = 2) AS duplicate_names,
       count(*) FILTER (len(tag_list) = 0 AND source <> 'chart_seed') AS untagged_non_seeds,
       {_percent_sql("popularity_tier = 'niche'")} AS niche_rate
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, artist_key) AS copy_no
      FROM ({RANKED_LOG_SQL}))
GROUP BY run_id"""


def metric_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a quality metric breached its threshold."""
    return quality.metric_breaches(_read_metric_history(spark, data_dir))


_MONITORED_SQL = (
    "FROM metric_results WHERE table_name IN ('ARTISTS_RAW', 'ARTISTS_CLEAN')"
)

METRIC_BREACHES_SQL = f"""
WITH times AS (
    SELECT table_name, metric_name, measurement_time AS t, max(value) AS peak,
           bool_or(if(metric_name = 'DMF_NICHE_RATE', value >= 80, value > 0)) AS bad
    FROM ({_MONITORED_SQL}) WHERE NOT isnan(value) GROUP BY ALL),
runs AS (
    SELECT *, lead(t) OVER series AS next_t, count(*) FILTER (NOT bad) OVER series AS good_before
    FROM times WINDOW series AS (PARTITION BY table_name, metric_name ORDER BY t))
SELECT table_name, metric_name, min(t) AS started_at, max(t) AS last_bad_at,
       last(next_t ORDER BY t) AS resolved_at, count(*) AS bad_times, max(peak) AS worst_value
FROM runs WHERE bad GROUP BY table_name, metric_name, good_before"""


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and row-count check status of the four datasets."""
    table_names = ("artists_raw", "run_ledger", "artist_embeddings")
    tables = {name: scan_table(spark, data_dir, name) for name in table_names}
    return gates.profile_tables(
        {**tables, "artists_clean": read_clean(spark, data_dir)}
    )


TABLE_PROFILE_SQL = f"""
SELECT 'artists_raw' AS table_name, count(*) AS record_count, 10 AS column_count,
       if(count(*) >= 1, 'pass', 'fail') AS status FROM artists_raw
UNION ALL SELECT 'run_ledger', count(*), 10, 'no_rule' FROM run_ledger
UNION ALL SELECT 'artist_embeddings', count(*), 5, 'no_rule' FROM artist_embeddings
UNION ALL SELECT 'artists_clean', count(*), 12, 'no_rule' FROM ({ARTISTS_CLEAN_SQL})"""


def freshness_gate(
    spark: SparkSession,
    data_dir: str,
    check_times: Sequence[datetime] = FRESHNESS_CLOCKS,
) -> DataFrame:
    """Check whether ingestion has succeeded within the last 24 hours at each check time."""
    return gates.freshness_gate(scan_table(spark, data_dir, "run_ledger"), check_times)


FRESHNESS_GATE_SQL = f"""
SELECT checked_at, if(s.run_id IS NULL, 'fail', 'pass') AS status,
       CASE WHEN s.run_id IS NOT NULL THEN 'fresh'
            WHEN EXISTS (FROM run_ledger) THEN 'no_recent_success'
            ELSE 'empty_ledger' END AS reason,
       s.run_ts AS success_ts, s.run_id AS success_run_id,
       (SELECT max(run_ts) FROM run_ledger) AS last_run_ts
FROM (SELECT unnest({[ts.isoformat() for ts in FRESHNESS_CLOCKS]})::TIMESTAMPTZ AS checked_at)
LEFT JOIN run_ledger s ON s.status = 'success' AND s.run_ts >= checked_at - INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY checked_at ORDER BY s.run_ts DESC, s.run_id DESC) = 1"""


def recent_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent metric results for the log and the clean table."""
    return gates.recent_metrics(_read_metric_history(spark, data_dir))


_NEWEST_FIRST_SQL = (
    "ORDER BY measurement_time DESC, metric_name, table_name, value DESC NULLS LAST"
)

RECENT_METRICS_SQL = f"""
SELECT (row_number() OVER ({_NEWEST_FIRST_SQL}))::INT AS rank, * FROM ({_MONITORED_SQL})
QUALIFY rank <= 20"""


def duplicate_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the latest metric results report duplicate artists in the clean table."""
    return gates.duplicate_gate(_read_metric_history(spark, data_dir))


_READING_SQL = """
count(metric_name) AS known,
first(value ORDER BY rank) FILTER (metric_name = 'DMF_DUPLICATE_ARTISTS') AS reading,
max(measurement_time) FILTER (metric_name = 'DMF_DUPLICATE_ARTISTS') AS read_at,
CASE WHEN known = 0 THEN 'warn' WHEN reading > 0 AND NOT isnan(reading) THEN 'fail'
     ELSE 'pass' END AS status"""

DUPLICATE_GATE_SQL = f"""
SELECT status,
       CASE WHEN status = 'warn' THEN 'no_results' WHEN status = 'fail' THEN 'duplicates'
            WHEN read_at IS NULL THEN 'not_measured' ELSE 'no_duplicates' END AS reason,
       reading AS value, read_at AS measurement_time
FROM (SELECT {_READING_SQL} FROM ({RECENT_METRICS_SQL}))"""


def gate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both nightly gates for each past day to show when a run would have been blocked."""
    return gates.gate_history(
        scan_table(spark, data_dir, "run_ledger"), _read_metric_history(spark, data_dir)
    )


GATE_HISTORY_SQL = f"""
WITH dates AS (
    SELECT timezone('UTC', run_ts)::DATE AS d FROM run_ledger
    UNION SELECT timezone('UTC', measurement_time)::DATE FROM metric_results),
days AS (
    SELECT d::DATE AS check_day, timezone('UTC', d + INTERVAL 6 HOURS) AS clock
    FROM (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS d FROM dates)),
recent AS (
    SELECT *, row_number() OVER (PARTITION BY check_day {_NEWEST_FIRST_SQL}) AS rank
    FROM days LEFT JOIN ({_MONITORED_SQL}) ON measurement_time <= clock QUALIFY rank <= 20),
judged AS (SELECT check_day, clock, {_READING_SQL} FROM recent GROUP BY check_day, clock)
SELECT check_day, max(run_ts) AS last_success_ts,
       if(last_success_ts >= clock - INTERVAL 24 HOURS, 'pass', 'fail') AS freshness,
       j.status AS duplicates, reading AS duplicate_value,
       'fail' IN (freshness, duplicates) AS blocked
FROM judged j LEFT JOIN run_ledger r ON r.status = 'success' AND run_ts <= clock
GROUP BY check_day, clock, j.status, reading"""
