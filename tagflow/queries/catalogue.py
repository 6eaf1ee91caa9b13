"""Queries that build, store, deploy and serve the clean table and the pair table."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tagflow.functions.times import instant
from tagflow.operators import cleaning, cooccurrence
from tagflow.operators.policy import PRIVILEGED_ROLES
from tagflow.plans.refresh import refresh_clean, refresh_derived
from tagflow.plans.warehouse import PAIRS
from tagflow.queries.common import (
    LAST_MONTH,
    create_temp_deployment,
    create_temp_warehouse,
    read_log,
    read_tagged,
)
from tagflow.schemas import ARTISTS_RAW
from tagflow.session import run_concurrently
from tagflow.sources.scratch import materialize

READER_ROLES = (*PRIVILEGED_ROLES, "ANALYST")

# Every log row with its artist key, parsed tags, popularity tier and global rank (latest first).
RANKED_LOG_SQL = """
SELECT *, upper(artist_name) AS artist_key,
       coalesce(listeners >= 100 AND trim(artist_name, ' ') <> '', false) AS valid,
       CASE WHEN json_valid(tags) THEN
           CASE WHEN json_type(tags) = 'ARRAY' THEN json_extract_string(tags, '$[*]') END
       END AS tag_list,
       CASE WHEN listeners >= 1000000 THEN 'mega' WHEN listeners >= 100000 THEN 'major'
            WHEN listeners >= 10000 THEN 'mid' ELSE 'niche' END AS popularity_tier,
       date_trunc('month', timezone('UTC', run_ts))::DATE AS run_month,
       row_number() OVER (ORDER BY run_ts DESC,
           list_position(['snowball', 'refresh', 'chart_seed'], source) NULLS LAST,
           listeners DESC NULLS LAST, playcount DESC NULLS LAST, run_id DESC,
           artist_name DESC NULLS LAST, mbid DESC NULLS LAST, tags DESC NULLS LAST,
           bio_summary DESC NULLS LAST, discovery_tag DESC NULLS LAST, source DESC NULLS LAST
       ) AS place
FROM artists_raw"""

VALID_ROWS_SQL = f"SELECT * FROM ({RANKED_LOG_SQL}) WHERE valid"

WINNERS_SQL = f"""
SELECT * FROM ({VALID_ROWS_SQL}) QUALIFY place = min(place) OVER (PARTITION BY artist_key)"""


def latest_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid raw record for each artist, whether or not it has tags."""
    latest_records = cleaning.get_latest_per_artist(
        cleaning.filter_valid_observations(read_log(spark, data_dir))
    )
    return latest_records.select("artist_key", *ARTISTS_RAW.names)


LATEST_PER_ARTIST_SQL = (
    f"SELECT artist_key, {', '.join(ARTISTS_RAW.names)} FROM ({WINNERS_SQL})"
)


def artists_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the clean table: the latest row per artist, with parsed tags and tier."""
    warehouse = create_temp_warehouse(spark, data_dir)
    refresh_clean(warehouse, read_log(spark, data_dir))
    return warehouse.clean.read()


ARTISTS_CLEAN_SQL = f"""
SELECT artist_name, mbid, listeners, playcount, bio_summary, source, discovery_tag, run_id, run_ts,
       tag_list AS tags, len(tag_list) AS tag_count, popularity_tier
FROM ({WINNERS_SQL}) WHERE source = 'chart_seed' OR len(tag_list) > 0"""


def tag_co_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the tag pairs shared by three or more artists, with listener statistics."""
    pairs = create_temp_warehouse(spark, data_dir).pairs
    pairs.replace(cooccurrence.tag_co_occurrence(read_tagged(spark, data_dir)))
    return pairs.read()


TAG_CO_OCCURRENCE_SQL = f"""
WITH held AS (SELECT artist_name, listeners, unnest(tags) AS tag FROM ({ARTISTS_CLEAN_SQL}))
SELECT a.tag AS tag_a, b.tag AS tag_b, count(DISTINCT a.artist_name) AS artist_count,
       sum(a.listeners)::BIGINT AS total_listeners, avg(a.listeners) AS avg_listeners
FROM held a JOIN held b ON a.artist_name = b.artist_name AND a.tag < b.tag
GROUP BY ALL HAVING artist_count >= 3"""


def refresh_derived_tables(
    spark: SparkSession, data_dir: str, first_build_before: datetime = LAST_MONTH
) -> DataFrame:
    """Build both derived tables up to a cutoff, then from the full log, and summarize each."""
    warehouse = create_temp_warehouse(spark, data_dir)
    log = read_log(spark, data_dir)
    derived_tables = {
        "artists_clean": (warehouse.clean, "listeners"),
        "tag_co_occurrence": (warehouse.pairs, "total_listeners"),
    }
    build_stats = []
    build_inputs = [log.filter(col("run_ts") < instant(first_build_before)), log]
    for build_no, rows in enumerate(build_inputs, start=1):
        refresh_derived(warehouse, rows)
        table_stats = [
            table.read().agg(
                lit(build_no).alias("build_no"),
                lit(name).alias("table_name"),
                count("*").alias("row_count"),
                coalesce(F.sum(listener_column), lit(0)).alias("listeners_sum"),
            )
            for name, (table, listener_column) in derived_tables.items()
        ]
        build_stats.append(materialize(reduce(DataFrame.unionByName, table_stats)))
    return reduce(DataFrame.unionByName, build_stats)


def with_log_sql(statement: str, log_sql: str) -> str:
    """Rewrite a statement from this module to read from `log_sql` instead of `artists_raw`."""
    return statement.replace("FROM artists_raw", f"FROM ({log_sql})")


_BUILD_SIZES_SQL = f"""
SELECT 'artists_clean' AS table_name, count(*) AS row_count,
       coalesce(sum(listeners), 0)::BIGINT AS listeners_sum FROM ({ARTISTS_CLEAN_SQL})
UNION ALL
SELECT 'tag_co_occurrence', count(*), coalesce(sum(total_listeners), 0)::BIGINT
FROM ({TAG_CO_OCCURRENCE_SQL})"""

_EARLIER_LOG_SQL = (
    f"FROM artists_raw WHERE run_ts < TIMESTAMPTZ '{LAST_MONTH.isoformat()}'"
)

REFRESH_DERIVED_TABLES_SQL = f"""
SELECT 1 AS build_no, * FROM ({with_log_sql(_BUILD_SIZES_SQL, _EARLIER_LOG_SQL)})
UNION ALL SELECT 2, * FROM ({_BUILD_SIZES_SQL})"""


def deploy_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy and load the five tables, redeploy without loading, and list their columns."""
    deployment = create_temp_deployment(spark, data_dir)
    deployment.deploy(data_dir)
    deployment.deploy()
    return deployment.describe()


def visible_pairs_by_role(
    spark: SparkSession, data_dir: str, roles: tuple[str, ...] = READER_ROLES
) -> DataFrame:
    """Grant each role in turn and return the deployed pair table rows visible to the reader."""
    deployment = create_temp_deployment(spark, data_dir)
    deployment.warehouse.pairs.replace(
        cooccurrence.tag_co_occurrence(read_tagged(spark, data_dir))
    )
    deployment.register([PAIRS])
    read_tasks = []
    for role in roles:
        deployment.access.grant(role, deployment.access.own_name)
        visible_pairs = spark.table(deployment.full_name(PAIRS))
        read_tasks.append(
            partial(
                materialize, visible_pairs.select(lit(role).alias("reader_role"), "*")
            )
        )
    return reduce(DataFrame.unionByName, run_concurrently(spark, *read_tasks))


VISIBLE_PAIRS_BY_ROLE_SQL = f"""
SELECT unnest(CASE WHEN artist_count >= 10 THEN ['ACCOUNTADMIN', 'DSS_ROLE', 'ANALYST']
                   ELSE ['ACCOUNTADMIN', 'DSS_ROLE'] END) AS reader_role, *
FROM ({TAG_CO_OCCURRENCE_SQL})"""
