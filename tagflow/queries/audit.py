"""Audit queries for the log and the run ledger."""

from pyspark.sql import DataFrame, SparkSession

from tagflow.operators import log_reports, sketches
from tagflow.queries.catalogue import ARTISTS_CLEAN_SQL, RANKED_LOG_SQL, VALID_ROWS_SQL
from tagflow.queries.common import read_log
from tagflow.sources.scratch import create_temp_location
from tagflow.sources.stored import KeyedTable
from tagflow.sources.tables import scan_table


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with the log to find crashed runs, missing rows and replayed writes."""
    ledger = scan_table(spark, data_dir, "run_ledger")
    return log_reports.ledger_reconciliation(read_log(spark, data_dir), ledger)


LEDGER_RECONCILIATION_SQL = """
WITH logged AS (
    SELECT run_id, sum(copies)::BIGINT AS total, count(*) AS different
    FROM (SELECT *, count(*) AS copies FROM artists_raw GROUP BY ALL) GROUP BY run_id)
SELECT run_id, coalesce(total, 0) AS log_rows, coalesce(different, 0) AS distinct_rows,
       rows_written,
       CASE WHEN status IS NULL THEN 'no_ledger_row' WHEN rows_written IS NULL THEN 'unknown'
            WHEN log_rows = rows_written THEN 'ok' WHEN log_rows < rows_written THEN 'rows_missing'
            ELSE 'rows_surplus' END AS verdict
FROM logged FULL JOIN run_ledger USING (run_id)"""


def run_profile_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run successes, rows written, throughput and timeouts by configured limits."""
    return log_reports.run_profile_throughput(scan_table(spark, data_dir, "run_ledger"))


def _limit_sql(key: str) -> str:
    value_sql = f"try_cast((if(json_valid(config), config, NULL) -> '$.{key}')::VARCHAR AS DOUBLE)"
    return f"if({value_sql} = floor({value_sql}), {value_sql}, -1)::BIGINT"


RUN_PROFILE_THROUGHPUT_SQL = f"""
SELECT time_limit_s, max_new_artists, max_tags, count(*) AS runs,
       count(*) FILTER (status = 'success') AS successes,
       coalesce(sum(written), 0)::BIGINT AS rows_written,
       count(*) FILTER (time_limit_s > 0 AND elapsed_seconds >= time_limit_s - 60) AS timed_out,
       sum(written) FILTER (timed) / sum(elapsed_seconds) FILTER (timed) AS rows_per_second
FROM (SELECT status, rows_written AS written, elapsed_seconds,
             rows_written IS NOT NULL AND elapsed_seconds > 0 AS timed,
             {_limit_sql("RUN_TIME_LIMIT_S")} AS time_limit_s,
             {_limit_sql("MAX_NEW_ARTISTS")} AS max_new_artists,
             {_limit_sql("MAX_TAGS")} AS max_tags
      FROM run_ledger)
GROUP BY ALL"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows per month by outcome: kept in the clean table, or the reason for exclusion."""
    return log_reports.cleaning_funnel(read_log(spark, data_dir))


CLEANING_FUNNEL_SQL = f"""
SELECT month_start, outcome, count(*) AS row_count FROM (
    SELECT run_month AS month_start,
           CASE WHEN coalesce(trim(artist_name, ' '), '') = '' THEN 'blank_name'
                WHEN NOT valid THEN 'under_floor'
                WHEN place > min(place) OVER (PARTITION BY artist_key, valid) THEN 'superseded'
                WHEN source = 'chart_seed' OR len(tag_list) > 0 THEN 'kept'
                ELSE 'untagged' END AS outcome
    FROM ({RANKED_LOG_SQL}))
GROUP BY ALL"""


def catalogue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-seen artists per run, excluding rediscoveries that the ledger counts as new."""
    return log_reports.catalogue_growth(read_log(spark, data_dir))


CATALOGUE_GROWTH_SQL = f"""
WITH members AS (
    SELECT DISTINCT run_id, min(run_ts) OVER (PARTITION BY run_id) AS run_ts, artist_key
    FROM ({VALID_ROWS_SQL})),
runs AS (
    SELECT run_id, run_ts, count(*) AS artists, count(*) FILTER (visit = 1) AS new_artists
    FROM (SELECT *, row_number() OVER (PARTITION BY artist_key ORDER BY run_ts, run_id) AS visit
          FROM members)
    GROUP BY ALL)
SELECT *, (sum(new_artists) OVER (ORDER BY run_ts, run_id))::BIGINT AS catalogue_size FROM runs"""


def discovery_tag_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the artists the crawler found through each discovery tag, and how many were new."""
    return log_reports.discovery_tag_yield(read_log(spark, data_dir))


DISCOVERY_TAG_YIELD_SQL = f"""
WITH found AS (
    SELECT discovery_tag, artist_key,
           row_number() OVER (PARTITION BY artist_key ORDER BY run_ts, discovery_tag) = 1 AS credit
    FROM ({VALID_ROWS_SQL}) WHERE source = 'snowball' AND discovery_tag IS NOT NULL)
SELECT f.discovery_tag, count(DISTINCT artist_key) AS artists,
       count(*) FILTER (credit) AS first_found, count(listeners) FILTER (credit) AS still_clean,
       coalesce(sum(listeners) FILTER (credit), 0)::BIGINT AS clean_listeners
FROM found f LEFT JOIN ({ARTISTS_CLEAN_SQL}) c ON upper(c.artist_name) = artist_key
GROUP BY ALL"""


def seed_hidden_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover earlier tags and biographies for artists whose latest row is an untagged seed."""
    return log_reports.recover_seed_hidden_tags(read_log(spark, data_dir))


SEED_HIDDEN_TAGS_SQL = f"""
SELECT c.artist_name, c.listeners, c.run_ts AS seed_ts, v.tag_list AS recovered_tags,
       v.bio_summary AS recovered_bio, v.run_ts AS recovered_ts
FROM ({ARTISTS_CLEAN_SQL}) c
LEFT JOIN (FROM ({VALID_ROWS_SQL}) WHERE len(tag_list) > 0) v ON artist_key = upper(c.artist_name)
WHERE c.source = 'chart_seed' AND coalesce(c.tag_count, 0) = 0
QUALIFY row_number() OVER (PARTITION BY c.artist_name ORDER BY place) = 1"""


def approx_distinct_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate distinct artist counts over date ranges."""
    location = create_temp_location(spark, "daily-summaries")
    summaries = KeyedTable(spark, location, sketches.DAILY_SUMMARY, ["run_day"])
    summaries.replace(sketches.daily_artist_summaries(read_log(spark, data_dir)))
    return sketches.approx_distinct_artists(summaries.read())


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent tag pairs in the raw log, showing where crawling concentrates."""
    return sketches.approx_frequent_pairs(read_log(spark, data_dir))


APPROX_FREQUENT_PAIRS_SQL = f"""
WITH held AS (SELECT place, unnest(list_distinct(tag_list)) AS tag FROM ({RANKED_LOG_SQL}))
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS estimated_rows
FROM held a JOIN held b ON a.place = b.place AND a.tag < b.tag
GROUP BY ALL HAVING count(*) * 250 >= (SELECT count(*) FROM artists_raw)"""
