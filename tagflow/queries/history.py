"""Change history queries for artists, popularity tiers and tags."""

from pyspark.sql import DataFrame, SparkSession

from tagflow.operators import history, snapshots
from tagflow.queries.catalogue import ARTISTS_CLEAN_SQL, RANKED_LOG_SQL, VALID_ROWS_SQL
from tagflow.queries.common import read_log


def _timeline_sql(condition: str) -> str:
    return f"""
    SELECT *, list_sort(list_distinct(coalesce(tag_list, []))) AS tag_set
    FROM ({VALID_ROWS_SQL}) WHERE {condition}
    QUALIFY place = min(place) OVER (PARTITION BY artist_key, run_ts)"""


_IN_TIME_SQL = "WINDOW life AS (PARTITION BY artist_key ORDER BY run_ts)"


def artist_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each artist's tier and tags, with validity periods."""
    return history.artist_versions(read_log(spark, data_dir))


ARTIST_VERSIONS_SQL = f"""
WITH marked AS (
    SELECT *, (popularity_tier, tag_set) IS DISTINCT FROM lag((popularity_tier, tag_set)) OVER life
              AS starts
    FROM ({_timeline_sql("true")}) {_IN_TIME_SQL}),
numbered AS (
    SELECT *, (count(*) FILTER (starts) OVER life)::INT AS version_no FROM marked {_IN_TIME_SQL})
SELECT artist_key, version_no, min(run_ts) AS valid_from,
       lead(min(run_ts)) OVER (PARTITION BY artist_key ORDER BY version_no) AS valid_to,
       popularity_tier, tag_set, count(*) AS sightings
FROM numbered GROUP BY artist_key, version_no, popularity_tier, tag_set"""


def artist_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an event whenever an artist's tags change or listener drift exceeds the threshold."""
    return history.artist_change_events(read_log(spark, data_dir))


ARTIST_CHANGE_EVENTS_SQL = f"""
SELECT artist_key, run_ts, previous_ts, old_listeners, listeners AS new_listeners,
       abs(listeners - old_listeners) / old_listeners AS drift,
       list_sort(coalesce(tag_list, [])) IS DISTINCT FROM list_sort(coalesce(old_tags, []))
           AS tags_changed
FROM (SELECT *, lag(run_ts) OVER life AS previous_ts, lag(listeners) OVER life AS old_listeners,
             lag(tag_list) OVER life AS old_tags
      FROM ({_timeline_sql("source IS DISTINCT FROM 'chart_seed'")}) {_IN_TIME_SQL})
WHERE previous_ts IS NOT NULL AND (drift > 0.1::DOUBLE OR tags_changed)"""


def tag_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each tag was added to or removed from artists per month."""
    return history.tag_churn(read_log(spark, data_dir))


TAG_CHURN_SQL = f"""
WITH steps AS (
    SELECT *, lag(tag_set) OVER life AS old_set
    FROM ({_timeline_sql("len(list_distinct(tag_list)) > 0")}) {_IN_TIME_SQL}),
either AS (
    SELECT *, unnest(list_distinct(tag_set || old_set)) AS tag FROM steps WHERE old_set IS NOT NULL)
SELECT run_month AS month_start, tag, count(*) FILTER (list_contains(tag_set, tag)) AS gained,
       count(*) FILTER (list_contains(old_set, tag)) AS lost, count(DISTINCT artist_key) AS artists
FROM either WHERE list_contains(tag_set, tag) <> list_contains(old_set, tag) GROUP BY ALL"""


def rising_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest-growing artists in each popularity tier."""
    return history.rising_artists(read_log(spark, data_dir))


RISING_ARTISTS_SQL = f"""
WITH compared AS (
    SELECT c.popularity_tier, c.artist_name, c.listeners, v.listeners AS earlier_listeners,
           v.run_ts AS earlier_ts, (c.listeners - v.listeners) / v.listeners AS growth
    FROM ({ARTISTS_CLEAN_SQL}) c JOIN ({VALID_ROWS_SQL}) v
        ON artist_key = upper(c.artist_name) AND v.run_ts <= c.run_ts - INTERVAL 720 HOURS
    QUALIFY place = min(place) OVER (PARTITION BY artist_key))
SELECT popularity_tier,
       (row_number() OVER (PARTITION BY popularity_tier ORDER BY growth DESC, artist_name))::INT
           AS rank,
       * EXCLUDE (popularity_tier)
FROM compared WHERE growth > 0 QUALIFY rank <= 100"""


def monthly_clean_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build month-end snapshots of the clean table."""
    return snapshots.monthly_clean_snapshots(read_log(spark, data_dir))


_MONTHS_SQL = f"""
SELECT run_month AS month_start, lead(run_month) OVER (ORDER BY run_month) AS next_month
FROM ({RANKED_LOG_SQL}) GROUP BY run_month"""

MONTHLY_CLEAN_SNAPSHOTS_SQL = f"""
SELECT month_start, artist_key, artist_name, listeners, popularity_tier, tag_list AS tags, run_ts
FROM ({_MONTHS_SQL}) JOIN ({VALID_ROWS_SQL}) ON run_month <= month_start
QUALIFY place = min(place) OVER (PARTITION BY month_start, artist_key)
    AND (source = 'chart_seed' OR len(tag_list) > 0)"""


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month artist transitions between popularity tiers."""
    return snapshots.tier_transitions(read_log(spark, data_dir))


TIER_TRANSITIONS_SQL = f"""
WITH now AS ({MONTHLY_CLEAN_SNAPSHOTS_SQL}), earlier AS (
    SELECT next_month AS month_start, artist_key, popularity_tier
    FROM now JOIN ({_MONTHS_SQL}) USING (month_start) WHERE next_month IS NOT NULL)
SELECT month_start, coalesce(earlier.popularity_tier, 'absent') AS from_tier,
       coalesce(now.popularity_tier, 'absent') AS to_tier, count(*) AS artists
FROM earlier FULL JOIN now USING (month_start, artist_key) GROUP BY ALL"""


def tag_pair_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly co-occurrence counts to identify growing and declining tag pairs."""
    return snapshots.tag_pair_trend(read_log(spark, data_dir))


TAG_PAIR_TREND_SQL = f"""
WITH held AS (
    SELECT month_start, artist_key, unnest(list_distinct(tags)) AS tag
    FROM ({MONTHLY_CLEAN_SNAPSHOTS_SQL})),
counts AS (
    SELECT a.tag AS tag_a, b.tag AS tag_b, month_start, count(*) AS artists
    FROM held a JOIN held b USING (month_start, artist_key) WHERE a.tag < b.tag GROUP BY ALL),
grid AS (
    SELECT tag_a, tag_b, unnest((SELECT list(month_start) FROM ({_MONTHS_SQL}))) AS month_start
    FROM (SELECT DISTINCT tag_a, tag_b FROM counts WHERE artists >= 3))
SELECT tag_a, tag_b, month_start, coalesce(artists, 0) AS artist_count,
       artist_count - lag(artist_count) OVER (PARTITION BY tag_a, tag_b ORDER BY month_start)
           AS delta
FROM grid LEFT JOIN counts USING (tag_a, tag_b, month_start)"""
