"""Table maintenance: retracting and restoring runs, consistency checks and encoder migration."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from tagflow.functions.times import instant
from tagflow.operators.cleaning import artists_clean
from tagflow.operators.skew import auto_salted_join
from tagflow.operators.vectors import provenance
from tagflow.operators.vectors.embedding import Encoder, hashed_words
from tagflow.operators.vectors.fingerprint import Fingerprint
from tagflow.plans import retraction
from tagflow.plans.embeddings import (
    EncoderMismatch,
    bootstrap_embeddings,
    merge_embeddings,
    stored_encoder,
)
from tagflow.plans.migration import migrate_embeddings
from tagflow.plans.refresh import refresh_derived
from tagflow.plans.verification import verify_derived
from tagflow.plans.warehouse import CLEAN, PAIRS
from tagflow.queries.catalogue import (
    ARTISTS_CLEAN_SQL,
    TAG_CO_OCCURRENCE_SQL,
    with_log_sql,
)
from tagflow.queries.common import (
    AS_OF,
    AS_OF_SQL,
    LAST_MONTH,
    create_temp_warehouse,
    read_clean,
    read_log,
)
from tagflow.queries.vectors import EMBEDDABLE_BIOS_SQL, EMBEDDING_BACKLOG_SQL
from tagflow.schemas import INT, LONG, STRING, columns
from tagflow.sources.tables import create_literal_df
from tagflow.streaming.follower import LogFollower

# Cutoff timestamps that these queries use to split the log into earlier and later rows.
MARCH, MAY = (datetime(2025, month, 1, tzinfo=UTC) for month in (3, 5))

LIFECYCLE_REPORT = columns(
    step_no=INT,
    status=STRING,
    inserted=LONG,
    updated=LONG,
    encoder=STRING,
    row_count=LONG,
)


def retract_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract runs with no ledger entry from copies of the tables, and count the changed rows."""
    warehouse = create_temp_warehouse(
        spark, data_dir, "artists_raw", "run_ledger", "artist_embeddings"
    )
    refresh_derived(warehouse, warehouse.log.read())
    return retraction.retract_runs(warehouse)


_RECORDED_LOG_SQL = "FROM artists_raw SEMI JOIN run_ledger USING (run_id)"


def _table_repair_counts_sql(
    table_name: str,
    query: str,
    key: str,
    listeners_col: str,
    old_log: str,
    new_log: str,
) -> str:
    return f"""(
    WITH o AS ({with_log_sql(query, old_log)}), n AS ({with_log_sql(query, new_log)}),
         gone AS (SELECT {key} FROM (FROM o EXCEPT FROM n)),
         come AS (SELECT {key} FROM (FROM n EXCEPT FROM o))
    SELECT '{table_name}', (SELECT count(*) FROM o), (SELECT count(*) FROM (FROM come EXCEPT FROM gone)),
           (SELECT count(*) FROM (FROM come INTERSECT FROM gone)),
           (SELECT count(*) FROM (FROM gone EXCEPT FROM come)),
           count(*), coalesce(sum({listeners_col}), 0)::BIGINT
    FROM n)"""


_PAIR_COUNTS_SQL = f"SELECT * EXCLUDE (avg_listeners) FROM ({TAG_CO_OCCURRENCE_SQL})"


def _derived_repair_counts_sql(old_log: str, new_log: str) -> str:
    """Build SQL that counts row changes in both derived tables, given old and new log queries."""
    clean_sql = _table_repair_counts_sql(
        CLEAN, ARTISTS_CLEAN_SQL, "upper(artist_name)", "listeners", old_log, new_log
    )
    pairs_sql = _table_repair_counts_sql(
        PAIRS, _PAIR_COUNTS_SQL, "tag_a, tag_b", "total_listeners", old_log, new_log
    )
    return f"{clean_sql} UNION ALL {pairs_sql}"


RETRACT_RUNS_SQL = f"""
WITH crashed AS (SELECT run_id FROM artists_raw EXCEPT SELECT run_id FROM run_ledger)
SELECT 'artists_raw' AS table_name, count(*) AS rows_before, 0::BIGINT AS inserted,
       0::BIGINT AS updated, count(c.run_id) AS deleted, count(*) - deleted AS rows_after,
       NULL::BIGINT AS listeners_sum
FROM artists_raw a LEFT JOIN crashed c ON a.run_id = c.run_id
UNION ALL
SELECT 'artist_embeddings', count(*), 0, 0, count(run_id), count(*) - count(run_id), NULL
FROM artist_embeddings LEFT JOIN crashed ON source_run_id = run_id
UNION ALL {_derived_repair_counts_sql("FROM artists_raw", _RECORDED_LOG_SQL)}"""


def restore_retracted_runs(
    spark: SparkSession, data_dir: str, since: datetime = MARCH
) -> DataFrame:
    """Retract crashed runs, restore the recent ones, and count the rows changed by the restore."""
    warehouse = create_temp_warehouse(
        spark, data_dir, "artists_raw", "run_ledger", "artist_embeddings"
    )
    retraction.retract_runs(warehouse)
    refresh_derived(warehouse, warehouse.log.read())
    recent_rows = retraction.quarantined_rows(warehouse).filter(
        col("run_ts") >= instant(since)
    )
    return retraction.restore_runs(warehouse, recent_rows)


_RECENT_RUNS_SQL = f"""
SELECT run_id FROM artists_raw WHERE run_ts >= TIMESTAMPTZ '{MARCH.isoformat()}'"""

_RESTORED_LOG_SQL = f"""
FROM artists_raw WHERE run_id IN (SELECT run_id FROM run_ledger UNION {_RECENT_RUNS_SQL})"""

RESTORE_RETRACTED_RUNS_SQL = f"""
WITH crashed AS (
    SELECT run_id AS crashed_id, run_id IN ({_RECENT_RUNS_SQL}) AS is_back
    FROM (SELECT run_id FROM artists_raw EXCEPT SELECT run_id FROM run_ledger)),
sizes AS (
    SELECT 'artists_raw' AS table_name, count(*) - count(crashed_id) AS rows_before,
           count(*) FILTER (is_back) AS inserted
    FROM artists_raw LEFT JOIN crashed ON run_id = crashed_id
    UNION ALL
    SELECT 'artist_embeddings', count(*) - count(crashed_id), count(*) FILTER (is_back)
    FROM artist_embeddings LEFT JOIN crashed ON source_run_id = crashed_id)
SELECT *, 0::BIGINT AS updated, 0::BIGINT AS deleted, rows_before + inserted AS rows_after,
       NULL::BIGINT AS listeners_sum
FROM sizes
UNION ALL {_derived_repair_counts_sql(_RECORDED_LOG_SQL, _RESTORED_LOG_SQL)}"""


def follow_corrected_log(
    spark: SparkSession,
    data_dir: str,
    late_cutoff: datetime = MARCH,
    lag: str = "1 second",
) -> DataFrame:
    """Retract runs while one live stream maintains both derived tables, and return their rows.

    Rows from crashed runs and all recent rows are appended to the log first. The crashed runs are
    then retracted, and the remaining older rows are appended as late-arriving data.
    """
    warehouse = create_temp_warehouse(spark, data_dir, "run_ledger")
    finished_runs = (
        warehouse.ledger.read().select("run_id", lit(True).alias("finished")).distinct()
    )
    log = read_log(spark, data_dir)
    flagged_log = auto_salted_join(
        log, finished_runs, ["run_id"], spread_by="artist_name", how="left"
    )
    is_late = isnotnull("finished") & (col("run_ts") < instant(late_cutoff))

    stream = LogFollower(warehouse).follow(lag)
    try:
        warehouse.log.append(flagged_log.filter(~is_late))
        stream.processAllAvailable()
        retraction.retract_runs(warehouse)
        stream.processAllAvailable()
        warehouse.log.append(flagged_log.filter(is_late))
        stream.processAllAvailable()
    finally:
        stream.stop()

    artists = warehouse.clean.read().select(
        lit(CLEAN), "artist_name", lit(""), "run_id", "listeners", lit(1)
    )
    pairs = warehouse.pairs.read().select(
        lit(PAIRS), "tag_a", "tag_b", lit(None), "total_listeners", "artist_count"
    )
    column_names = (
        "table_name",
        "key_a",
        "key_b",
        "run_id",
        "listeners",
        "artist_count",
    )
    return artists.union(pairs).toDF(*column_names)


FOLLOW_CORRECTED_LOG_SQL = f"""
SELECT 'artists_clean' AS table_name, artist_name AS key_a, '' AS key_b, run_id, listeners,
       1::BIGINT AS artist_count
FROM ({with_log_sql(ARTISTS_CLEAN_SQL, _RECORDED_LOG_SQL)})
UNION ALL
SELECT 'tag_co_occurrence', tag_a, tag_b, NULL, total_listeners, artist_count
FROM ({with_log_sql(TAG_CO_OCCURRENCE_SQL, _RECORDED_LOG_SQL)})"""


def derived_table_faults(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_MONTH
) -> DataFrame:
    """Build the derived tables as of `cutoff`, and report discrepancies against the full log."""
    warehouse = create_temp_warehouse(spark, data_dir)
    log = read_log(spark, data_dir)
    refresh_derived(warehouse, log.filter(col("run_ts") < instant(cutoff)))
    return verify_derived(warehouse, log)


def _table_discrepancies_sql(table_name: str, query: str, key: str) -> str:
    old_log = f"FROM artists_raw WHERE run_ts < TIMESTAMPTZ '{LAST_MONTH.isoformat()}'"
    return f"""(
    WITH o AS ({with_log_sql(query, old_log)}), n AS ({query})
    SELECT '{table_name}' AS table_name, key, if(count(*) = 2, 'outdated', min(fault)) AS fault
    FROM (SELECT [{key}] AS key, 'surplus' AS fault FROM (FROM o EXCEPT FROM n)
          UNION ALL SELECT [{key}], 'missing' FROM (FROM n EXCEPT FROM o))
    GROUP BY key)"""


DERIVED_TABLE_FAULTS_SQL = f"""
{_table_discrepancies_sql(CLEAN, ARTISTS_CLEAN_SQL, "upper(artist_name)")}
UNION ALL {_table_discrepancies_sql(PAIRS, TAG_CO_OCCURRENCE_SQL, "tag_a, tag_b")}"""


def vector_provenance(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder = hashed_words,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Merge into a copy of the embeddings table, and report which rows the encoder reproduces."""
    table = create_temp_warehouse(spark, data_dir, "artist_embeddings").embeddings
    merge_embeddings(table, read_clean(spark, data_dir), as_of, encoder)
    return provenance.vector_provenance(
        table.read(), read_log(spark, data_dir), encoder
    )


# Assumes the input embeddings were generated by a different encoder.
VECTOR_PROVENANCE_SQL = f"""
WITH logged AS (SELECT sha256(bio_summary) FROM artists_raw WHERE trim(bio_summary, ' ') <> '')
SELECT artist_name,
       CASE WHEN state IN ('missing', 'stale') THEN 'reproduced'
            WHEN NOT vector_usable THEN 'unusable'
            WHEN e.bio_hash IN (FROM logged) THEN 'different' ELSE 'no_text' END AS verdict
FROM ({EMBEDDING_BACKLOG_SQL}) LEFT JOIN artist_embeddings e USING (artist_name)"""


def encoder_migration(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder = hashed_words,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Migrate a copy of the embeddings table to another encoder, and report each row's outcome."""
    warehouse = create_temp_warehouse(spark, data_dir, "artist_embeddings")
    clean = read_clean(spark, data_dir)
    log = read_log(spark, data_dir)
    origins = migrate_embeddings(warehouse, clean, log, as_of, encoder)
    return origins.join(warehouse.embeddings.read(), "artist_name", "left").select(
        "artist_name",
        "origin",
        "bio_hash",
        "bio_embedding",
        "embedded_at",
        "source_run_id",
    )


# Matches the output of `encoder_migration`, excluding the embedding column.
MIGRATED_ORIGINS_SQL = f"""
WITH logged AS (SELECT DISTINCT sha256(bio_summary) AS logged_hash FROM artists_raw
                WHERE trim(bio_summary, ' ') <> '')
SELECT artist_name,
       CASE WHEN b.bio_hash IS NOT NULL THEN 'clean' WHEN logged_hash IS NOT NULL THEN 'log'
            ELSE 'lost' END AS origin,
       coalesce(b.bio_hash, logged_hash) AS bio_hash,
       CASE WHEN origin <> 'lost' THEN {AS_OF_SQL} END AS embedded_at,
       CASE origin WHEN 'clean' THEN b.run_id WHEN 'log' THEN e.source_run_id END AS source_run_id
FROM artist_embeddings e LEFT JOIN ({EMBEDDABLE_BIOS_SQL}) b USING (artist_name)
LEFT JOIN logged ON e.bio_hash = logged_hash"""


def vector_table_lifecycle(
    spark: SparkSession,
    data_dir: str,
    encoder_a: Encoder = partial(hashed_words, seed=0),
    encoder_b: Encoder = partial(hashed_words, seed=1),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Bootstrap, merge and migrate a new embeddings table with two encoders, and report each step.

    `encoder_a` bootstraps the table, and writes with `encoder_b` are rejected until the table is
    migrated to it. After that, writes with `encoder_a` are rejected. The log grows between steps.
    """
    warehouse = create_temp_warehouse(spark, data_dir)
    full_log = read_log(spark, data_dir)
    pre_march_log, pre_may_log = (
        full_log.filter(col("run_ts") < instant(cutoff)) for cutoff in (MARCH, MAY)
    )
    table = warehouse.embeddings

    def bootstrap(log: DataFrame, encoder: Encoder) -> int:
        return bootstrap_embeddings(table, artists_clean(log), as_of, encoder)

    def merge(log: DataFrame, encoder: Encoder) -> int:
        return merge_embeddings(table, artists_clean(log), as_of, encoder)

    def migrate(log: DataFrame, encoder: Encoder) -> int:
        migrate_embeddings(warehouse, artists_clean(log), log, as_of, encoder)
        return table.read().count()

    steps = [
        (bootstrap, pre_march_log, encoder_a),
        (bootstrap, pre_may_log, encoder_b),
        (merge, pre_may_log, encoder_b),
        (merge, pre_may_log, encoder_a),
        (migrate, pre_may_log, encoder_b),
        (merge, full_log, encoder_a),
        (merge, full_log, encoder_b),
    ]
    fingerprints = {
        "A": Fingerprint.of(spark, encoder_a),
        "B": Fingerprint.of(spark, encoder_b),
    }
    report, row_count = [], 0
    for step_no, (write, log, encoder) in enumerate(steps, start=1):
        try:
            status, written = "done", write(log, encoder)
        except EncoderMismatch:
            status, written = "refused", 0
        rows_before = row_count
        row_count = table.read().count()
        inserted, stored_fingerprint = (
            max(row_count - rows_before, 0),
            stored_encoder(table).fingerprint,
        )
        label = next(
            name
            for name, fingerprint in fingerprints.items()
            if stored_fingerprint.matches(fingerprint)
        )
        report.append((step_no, status, inserted, written - inserted, label, row_count))
    return create_literal_df(spark, report, LIFECYCLE_REPORT)


def _bios_before_sql(cutoff: datetime) -> str:
    log = f"FROM artists_raw WHERE run_ts < TIMESTAMPTZ '{cutoff.isoformat()}'"
    return (
        f"SELECT artist_name, bio_hash FROM ({with_log_sql(EMBEDDABLE_BIOS_SQL, log)})"
    )


VECTOR_TABLE_LIFECYCLE_SQL = f"""
WITH hashes AS (
    SELECT a.bio_hash AS loaded, coalesce(b.bio_hash, loaded) AS merged,
           coalesce(c.bio_hash, merged) AS final
    FROM ({_bios_before_sql(MARCH)}) a FULL JOIN ({_bios_before_sql(MAY)}) b USING (artist_name)
    FULL JOIN ({EMBEDDABLE_BIOS_SQL}) c USING (artist_name)),
steps AS (
    SELECT step_no, [NULL, loaded, loaded, loaded, merged, merged, merged, final] AS held
    FROM range(1, 8) AS numbers(step_no) LEFT JOIN hashes ON true)
SELECT step_no::INT AS step_no, if(step_no IN (2, 3, 6), 'refused', 'done') AS status,
       count(held[step_no + 1]) - count(held[step_no]) AS inserted,
       count(held[step_no]) FILTER (step_no = 5 OR held[step_no] <> held[step_no + 1]) AS updated,
       if(step_no < 5, 'A', 'B') AS encoder, count(held[step_no + 1]) AS row_count
FROM steps GROUP BY steps.step_no"""
