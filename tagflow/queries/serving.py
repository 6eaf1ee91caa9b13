"""Row visibility in the deployed tables across data updates, role changes and policy changes."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tagflow.config import NICHE
from tagflow.functions.times import instant
from tagflow.operators.policy import policy_with_privileged_bypass
from tagflow.plans.deploy import Deployment
from tagflow.plans.refresh import refresh_derived
from tagflow.plans.warehouse import LISTENER_COLUMNS, CLEAN
from tagflow.queries.catalogue import (
    ARTISTS_CLEAN_SQL,
    READER_ROLES,
    TAG_CO_OCCURRENCE_SQL,
    VISIBLE_PAIRS_BY_ROLE_SQL,
    with_log_sql,
)
from tagflow.queries.common import create_temp_deployment, read_log
from tagflow.queries.staging import GROWN_LOG_SQL, conform_staged_rows
from tagflow.schemas import INT, LONG, STRING, columns
from tagflow.sources.staging import filter_accepted_rows
from tagflow.sources.tables import create_literal_df
from tagflow.streaming.catalogue import stream_catalogue
from tagflow.streaming.follower import LogFollower
from tagflow.streaming.sources import replay_rows

# Cutoffs that split the log into an initial load, incremental batch, full refresh and stream.
STAGE_ENDS = tuple(datetime(2025, month, 1, tzinfo=UTC) for month in (3, 4, 5))

HIDE_NICHE = policy_with_privileged_bypass(f"{{0}} <> '{NICHE}'", "popularity_tier")
HIDE_UNTAGGED = policy_with_privileged_bypass("{0} > 0", "tag_count")

_SIZE_COLUMNS = {"table_name": STRING, "row_count": LONG, "listeners_sum": LONG}


def serve_deployed_tables(
    spark: SparkSession,
    data_dir: str,
    stage_ends: Sequence[datetime] = STAGE_ENDS,
    roles: Sequence[str] = READER_ROLES,
) -> DataFrame:
    """Deploy once, run each update mode, and report table sizes per role after each stage.

    The log is ingested as an initial load, an incremental batch, a full refresh and a stream; the
    staged rows follow as another batch. The reader uses a separate session and never reconnects.
    """
    deployment = create_temp_deployment(spark, data_dir)
    log = read_log(spark, data_dir)
    warehouse = deployment.warehouse
    reader_session = spark.newSession()
    stage_index = sum((col("run_ts") >= instant(end)).cast("int") for end in stage_ends)
    initial_df, batch_df, refresh_df, stream_df = (
        log.filter(stage_index == n) for n in range(4)
    )

    def run_initial_load(df: DataFrame) -> None:
        warehouse.log.append(df)
        deployment.deploy()

    def run_incremental_load(df: DataFrame) -> None:
        warehouse.log.append(df)
        LogFollower(warehouse).catch_up()

    def run_full_refresh(df: DataFrame) -> None:
        warehouse.log.append(df)
        refresh_derived(warehouse, warehouse.log.read())

    def run_streaming_load(df: DataFrame) -> None:
        stream_catalogue(replay_rows(df), warehouse, lag=None).awaitTermination()

    stages = [
        (run_initial_load, initial_df),
        (run_incremental_load, batch_df),
        (run_full_refresh, refresh_df),
        (run_streaming_load, stream_df),
        (
            run_incremental_load,
            filter_accepted_rows(conform_staged_rows(spark, data_dir)),
        ),
    ]
    results = []
    for stage_no, (run_stage, df) in enumerate(stages, start=1):
        run_stage(df)
        for role in roles:
            deployment.access.grant(role, deployment.access.own_name)
            results += [
                (stage_no, role, *size)
                for size in _get_served_table_sizes(reader_session, deployment)
            ]
    return create_literal_df(
        spark, results, columns(stage_no=INT, reader_role=STRING, **_SIZE_COLUMNS)
    )


_SERVED_SIZES_SQL = f"""
WITH readers AS (SELECT unnest({list(READER_ROLES)}) AS reader_role)
SELECT reader_role, 'artists_clean' AS table_name, count(listeners) AS row_count,
       coalesce(sum(listeners), 0)::BIGINT AS listeners_sum
FROM readers LEFT JOIN ({ARTISTS_CLEAN_SQL}) ON true GROUP BY reader_role
UNION ALL
SELECT reader_role, 'tag_co_occurrence', count(tag_a), coalesce(sum(total_listeners), 0)::BIGINT
FROM readers LEFT JOIN ({VISIBLE_PAIRS_BY_ROLE_SQL}) USING (reader_role) GROUP BY reader_role"""

_STAGE_LOGS_SQL = (
    *(
        f"FROM artists_raw WHERE run_ts < TIMESTAMPTZ '{end.isoformat()}'"
        for end in STAGE_ENDS
    ),
    "FROM artists_raw",
    GROWN_LOG_SQL,
)

SERVE_DEPLOYED_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT {stage_no} AS stage_no, * FROM ({with_log_sql(_SERVED_SIZES_SQL, log_sql)})"
    for stage_no, log_sql in enumerate(_STAGE_LOGS_SQL, start=1)
)


def governed_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the table sizes visible to a new session after each role or policy change.

    The reader starts with no role, then gets a privileged role, then an unprivileged one. A policy
    that hides niche artists is attached and persists across a redeployment. The privileged role is
    granted again, and finally the role is revoked and the policy detached.
    """
    deployment = create_temp_deployment(spark, data_dir, "artists_raw")
    access = deployment.access
    reader_name = deployment.access.own_name

    def revoke_role_and_detach_policy() -> None:
        access.revoke(reader_name)
        deployment.detach_policy(CLEAN, "hide_niche")

    stages = [
        deployment.deploy,
        lambda: access.grant("ACCOUNTADMIN", reader_name),
        lambda: access.grant("ANALYST", reader_name),
        lambda: deployment.attach_policy(CLEAN, "hide_niche", HIDE_NICHE),
        deployment.deploy,
        lambda: access.grant("ACCOUNTADMIN", reader_name),
        revoke_role_and_detach_policy,
    ]
    results = []
    for stage_no, run_stage in enumerate(stages, start=1):
        run_stage()
        results += [
            (stage_no, *size)
            for size in _get_served_table_sizes(spark.newSession(), deployment)
        ]
    return create_literal_df(spark, results, columns(stage_no=INT, **_SIZE_COLUMNS))


GOVERNED_READS_SQL = f"""
WITH stages AS (
    SELECT stage_no::INT AS stage_no, stage_no IN (2, 6) AS privileged,
           stage_no IN (4, 5, 6) AS hides_niche
    FROM range(1, 8) AS numbers(stage_no))
SELECT stage_no, 'artists_clean' AS table_name, count(listeners) AS row_count,
       coalesce(sum(listeners), 0)::BIGINT AS listeners_sum
FROM stages LEFT JOIN ({ARTISTS_CLEAN_SQL})
    ON privileged OR NOT hides_niche OR popularity_tier <> 'niche'
GROUP BY stage_no
UNION ALL
SELECT stage_no, 'tag_co_occurrence', count(tag_a), coalesce(sum(total_listeners), 0)::BIGINT
FROM stages LEFT JOIN ({TAG_CO_OCCURRENCE_SQL}) ON privileged OR artist_count >= 10
GROUP BY stage_no"""


def policy_preview(
    spark: SparkSession,
    data_dir: str,
    roles: Sequence[str | None] = (*READER_ROLES, None),
) -> DataFrame:
    """Count the rows hidden from each role by the tag pair policy and two proposed policies.

    One proposed policy hides niche artists and the other untagged artists. Neither is attached.
    """
    deployment = create_temp_deployment(spark, data_dir)
    refresh_derived(deployment.warehouse, read_log(spark, data_dir))
    proposed_policies = {
        (CLEAN, "hide_niche"): HIDE_NICHE,
        (CLEAN, "hide_untagged"): HIDE_UNTAGGED,
    }
    return deployment.preview(proposed_policies, roles)


POLICY_PREVIEW_SQL = f"""
WITH readers AS (SELECT unnest({list(READER_ROLES)}) AS reader_role UNION ALL SELECT NULL),
artists AS (
    SELECT popularity_tier = 'niche' AS niche, coalesce(tag_count, 0) = 0 AS untagged
    FROM ({ARTISTS_CLEAN_SQL})),
policies(table_name, policy) AS (
    VALUES ('artists_clean', 'hide_niche'), ('artists_clean', 'hide_untagged'),
           ('tag_co_occurrence', 'pair_visibility')),
rejections(policy, by_this, by_other) AS (
    SELECT 'hide_niche', niche, untagged FROM artists
    UNION ALL SELECT 'hide_untagged', untagged, niche FROM artists
    UNION ALL SELECT 'pair_visibility', artist_count < 10, false FROM ({TAG_CO_OCCURRENCE_SQL}))
SELECT table_name, policy, reader_role, count(by_this) AS row_count,
       count(by_this) FILTER (NOT (ordinary AND (by_this OR by_other))) AS visible_rows,
       count(*) FILTER (ordinary AND by_this) AS hidden_rows,
       count(*) FILTER (ordinary AND by_this AND NOT by_other) AS hidden_alone
FROM (SELECT *, coalesce(reader_role = 'ANALYST', true) AS ordinary FROM readers, policies)
LEFT JOIN rejections USING (policy) GROUP BY table_name, policy, reader_role"""


def _get_served_table_sizes(
    reader_session: SparkSession, deployment: Deployment
) -> list[tuple]:
    """Return each deployed derived table's row count and listener total as seen by the session."""
    size_dfs = [
        reader_session.table(deployment.full_name(table_name)).agg(
            lit(table_name), count("*"), coalesce(F.sum(listener_col), lit(0))
        )
        for table_name, listener_col in LISTENER_COLUMNS.items()
    ]
    return reduce(DataFrame.union, size_dfs).collect()
