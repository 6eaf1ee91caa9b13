"""Staged batches: validating them, appending them, and applying them to the derived tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tagflow.operators.differences import classify_clean_changes, classify_pair_changes
from tagflow.plans import ingest
from tagflow.plans.warehouse import CLEAN, INITIAL_LOAD, PAIRS
from tagflow.queries.catalogue import (
    ARTISTS_CLEAN_SQL,
    TAG_CO_OCCURRENCE_SQL,
    with_log_sql,
)
from tagflow.queries.common import create_temp_warehouse
from tagflow.sources.staging import conform_rows
from tagflow.sources.tables import scan_table
from tagflow.streaming.follower import LogFollower

logger = logging.getLogger(__name__)


def conform_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all staged rows to the log schema, adding a reject reason to invalid rows."""
    return conform_rows(scan_table(spark, data_dir, "staged_artists"))


CONFORM_STAGED_ROWS_SQL = r"""
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(run_ts, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){2}'
                || '(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?')
             THEN try_cast(run_ts || if(regexp_matches(run_ts, '(Z|[+-]\d\d:\d\d)$'), '', 'Z')
                           AS TIMESTAMPTZ) END AS typed_ts,
        CASE WHEN regexp_full_match(listeners, ' *[+-]?\d+ *')
             THEN try_cast(listeners AS BIGINT) END AS typed_listeners,
        CASE WHEN regexp_full_match(playcount, ' *[+-]?\d+ *')
             THEN try_cast(playcount AS BIGINT) END AS typed_playcount
    FROM staged_artists)
SELECT staged_id, run_id, typed_ts AS run_ts, artist_name, mbid, typed_listeners AS listeners,
       typed_playcount AS playcount, tags, left(bio_summary, 2000) AS bio_summary, source,
       discovery_tag,
       CASE WHEN run_id IS NULL THEN 'run_id' WHEN typed_ts IS NULL THEN 'run_ts'
            WHEN typed.listeners IS NOT NULL AND typed_listeners IS NULL THEN 'listeners'
            WHEN typed.playcount IS NOT NULL AND typed_playcount IS NULL THEN 'playcount'
       END AS reject_reason
FROM typed"""

_ACCEPTED_SQL = f"""
SELECT * EXCLUDE (staged_id, reject_reason) FROM ({CONFORM_STAGED_ROWS_SQL})
WHERE reject_reason IS NULL"""

GROWN_LOG_SQL = f"SELECT * FROM artists_raw UNION ALL {_ACCEPTED_SQL}"


def append_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged batch to a copy of the log, and count each run's rows before and after."""
    log = create_temp_warehouse(spark, data_dir, "artists_raw").log
    batch = "staged"
    result = ingest.append_observations(
        log, scan_table(spark, data_dir, "staged_artists"), batch
    )
    logger.info("appended %d rows and discarded %d", result.written, result.discarded)
    existing = log.read_batches([INITIAL_LOAD]).withColumn("appended", lit(False))
    combined = existing.unionByName(
        log.read_batches([batch]).withColumn("appended", lit(True))
    )
    return combined.groupBy("run_id").agg(
        count_if(~col("appended")).alias("rows_before"),
        count_if("appended").alias("rows_appended"),
        count("*").alias("rows_after"),
        F.max("run_ts").alias("last_run_ts"),
    )


APPEND_OBSERVATIONS_SQL = f"""
SELECT run_id, count(*) FILTER (NOT appended) AS rows_before,
       count(*) FILTER (appended) AS rows_appended, count(*) AS rows_after,
       max(run_ts) AS last_run_ts
FROM (SELECT *, false AS appended FROM artists_raw UNION ALL SELECT *, true FROM ({_ACCEPTED_SQL}))
GROUP BY run_id"""


def _prepare_follower_with_staged_batch(
    spark: SparkSession, data_dir: str, table: str
) -> LogFollower:
    """Build a derived table, append the staged batch to the log, and return the follower."""
    warehouse = create_temp_warehouse(spark, data_dir, "artists_raw")
    follower = LogFollower(warehouse, [table], measure=False)
    follower.catch_up()
    ingest.append_observations(
        warehouse.log, scan_table(spark, data_dir, "staged_artists")
    )
    return follower


def incremental_clean_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the staged batch to a stored clean table, and return the changed artists."""
    return classify_clean_changes(
        _prepare_follower_with_staged_batch(spark, data_dir, CLEAN).catch_up()
    )


INCREMENTAL_CLEAN_CHANGES_SQL = f"""
WITH o AS ({ARTISTS_CLEAN_SQL}), n AS ({with_log_sql(ARTISTS_CLEAN_SQL, GROWN_LOG_SQL)}),
     gone AS (FROM o EXCEPT FROM n), come AS (FROM n EXCEPT FROM o)
SELECT upper(coalesce(gone.artist_name, come.artist_name)) AS artist_key,
       CASE WHEN gone.artist_name IS NULL THEN 'insert' WHEN come.artist_name IS NULL THEN 'delete'
            ELSE 'update' END AS change,
       gone.artist_name AS old_artist_name, come.artist_name AS new_artist_name,
       gone.listeners AS old_listeners, come.listeners AS new_listeners,
       gone.tags AS old_tags, come.tags AS new_tags,
       gone.run_ts AS old_run_ts, come.run_ts AS new_run_ts
FROM gone FULL JOIN come ON upper(gone.artist_name) = upper(come.artist_name)"""


def incremental_pair_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the staged batch to the co-occurrence table, and return every pair before and after."""
    follower = _prepare_follower_with_staged_batch(spark, data_dir, PAIRS)
    pairs_before = follower.warehouse.pairs.read()
    follower.catch_up()
    return classify_pair_changes(pairs_before, follower.warehouse.pairs.read())


INCREMENTAL_PAIR_CHANGES_SQL = f"""
SELECT tag_a, tag_b,
       CASE WHEN o.artist_count IS NULL THEN 'insert' WHEN n.artist_count IS NULL THEN 'delete'
            WHEN o.artist_count = n.artist_count AND o.total_listeners = n.total_listeners
            THEN 'same' ELSE 'update' END AS change,
       o.artist_count AS old_artist_count, o.total_listeners AS old_total_listeners,
       n.artist_count, n.total_listeners, n.avg_listeners
FROM ({TAG_CO_OCCURRENCE_SQL}) o
FULL JOIN ({with_log_sql(TAG_CO_OCCURRENCE_SQL, GROWN_LOG_SQL)}) n USING (tag_a, tag_b)"""
