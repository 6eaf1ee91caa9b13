"""Backfills that replay an input table through a streaming job and return its stored output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tagflow.operators.quality import latest_measurements
from tagflow.operators.vectors.embedding import embeddable_bios
from tagflow.plans.warehouse import Warehouse
from tagflow.queries.catalogue import RANKED_LOG_SQL
from tagflow.queries.common import create_temp_warehouse, read_clean
from tagflow.queries.quality import QUALITY_METRICS_SQL
from tagflow.queries.staging import CONFORM_STAGED_ROWS_SQL
from tagflow.queries.vectors import EMBEDDABLE_BIOS_SQL, EMBEDDING_MERGE_SQL
from tagflow.streaming import activity, catalogue, landing
from tagflow.streaming.sources import replay_table


def _backfill(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    source_table: str = "artists_raw",
    loaded: tuple[str, ...] = (),
) -> Warehouse:
    warehouse = create_temp_warehouse(spark, data_dir, *loaded)
    job(
        replay_table(spark, data_dir, source_table), warehouse, lag=None
    ).awaitTermination()
    return warehouse


def stream_artists_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table incrementally. The result matches `artists_clean`."""
    return _backfill(spark, data_dir, catalogue.stream_artists_clean).clean.read()


def stream_tag_co_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the co-occurrence table incrementally. The result matches `tag_co_occurrence`."""
    return _backfill(spark, data_dir, catalogue.stream_tag_co_occurrence).pairs.read()


def stream_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics after each micro-batch of the log, and return the latest values."""
    warehouse = _backfill(spark, data_dir, catalogue.stream_metrics)
    return latest_measurements(warehouse.measurements.read(), warehouse.metrics)


STREAM_QUALITY_METRICS_SQL = f"""
SELECT * EXCLUDE (measurement_time) FROM ({QUALITY_METRICS_SQL}) WHERE EXISTS (FROM artists_raw)"""


def stream_embedding_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert embeddings per micro-batch, and return the stored hash for each current biography."""
    job = catalogue.stream_embedding_merge
    embeddings = _backfill(
        spark, data_dir, job, loaded=("artist_embeddings",)
    ).embeddings.read()
    bios = embeddable_bios(read_clean(spark, data_dir))
    return embeddings.join(bios, "artist_name", "left_semi").select(
        "artist_name", "bio_hash"
    )


STREAM_EMBEDDING_MERGE_SQL = f"""
SELECT artist_name, bio_hash
FROM ({EMBEDDING_MERGE_SQL}) SEMI JOIN ({EMBEDDABLE_BIOS_SQL}) USING (artist_name)"""


def stream_artist_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse artist documents from streamed API responses. The result matches `artist_documents`."""
    warehouse = _backfill(
        spark, data_dir, landing.stream_artist_documents, "api_responses"
    )
    return landing.documents_table(warehouse).read()


def stream_append_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate staged rows on arrival, and return each row's destination: log or rejects."""
    warehouse = _backfill(
        spark, data_dir, landing.stream_append_observations, "staged_artists"
    )
    accepted_log = landing.accepted_log(warehouse)
    rejects_log = landing.rejects_log(warehouse)
    accepted_rows = accepted_log.read().select(
        "staged_id", lit("log").alias("destination"), "run_ts", "listeners", "playcount"
    )
    rejected_rows = rejects_log.read().select(
        "staged_id", lit("rejects").alias("destination"), "reject_reason"
    )
    return rejected_rows.unionByName(accepted_rows, allowMissingColumns=True)


STREAM_APPEND_OBSERVATIONS_SQL = f"""
WITH judged AS ({CONFORM_STAGED_ROWS_SQL})
SELECT staged_id, 'log' AS destination, reject_reason, run_ts, listeners, playcount
FROM judged WHERE reject_reason IS NULL
UNION ALL SELECT staged_id, 'rejects', reject_reason, NULL, NULL, NULL
FROM judged WHERE reject_reason IS NOT NULL"""


def stream_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change feed, correcting for late data. The result matches `artist_change_events`."""
    return activity.events_table(
        _backfill(spark, data_dir, activity.stream_change_events)
    ).read()


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count log rows, invalid rows, artists and runs per day and source."""
    warehouse = _backfill(spark, data_dir, activity.stream_daily_activity)
    return activity.activity_table(warehouse).read()


STREAM_DAILY_ACTIVITY_SQL = f"""
SELECT timezone('UTC', run_ts)::DATE AS run_day, coalesce(source, 'unknown') AS source,
       count(*) AS row_count, count(*) FILTER (NOT valid) AS invalid_rows,
       count(DISTINCT artist_key) FILTER (valid) AS artists, count(DISTINCT run_id) AS runs
FROM ({RANKED_LOG_SQL}) GROUP BY 1, 2"""
