"""Queries that ingest landed crawls into the log and ledger and run the nightly pipeline."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tagflow.config import CHART_SEED, REFRESH, SNOWBALL
from tagflow.operators import changes
from tagflow.operators.snowball import snowball
from tagflow.plans import ingest, nightly
from tagflow.plans.warehouse import Warehouse
from tagflow.queries.catalogue import RANKED_LOG_SQL
from tagflow.queries.common import AS_OF, create_temp_warehouse
from tagflow.queries.crawl import ARTIST_DOCUMENTS_SQL
from tagflow.sources.scratch import create_temp_location
from tagflow.sources.tables import create_literal_df, scan_table


def _read_landed_crawls(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return scan_table(spark, data_dir, "crawl_runs"), scan_table(
        spark, data_dir, "api_responses"
    )


def _read_existing_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "artists_raw", missing_ok=True)


def latest_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's last known listener count and tags as the change detection baseline."""
    return changes.get_latest_baseline(_read_existing_log(spark, data_dir))


LATEST_BASELINE_SQL = f"""
SELECT lower(artist_name) AS name_key, artist_name,
       coalesce(first(listeners ORDER BY place) FILTER (listeners IS NOT NULL), 0) AS listeners,
       coalesce(first(tag_list ORDER BY place) FILTER (tags IS NOT NULL), []) AS tags
FROM ({RANKED_LOG_SQL}) WHERE artist_name IS NOT NULL GROUP BY artist_name
QUALIFY artist_name = max(artist_name) OVER (PARTITION BY lower(artist_name))"""


def refresh_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform sample of existing artists for each crawl to refresh."""
    crawls = scan_table(spark, data_dir, "crawl_runs")
    return changes.sample_artists_to_refresh(crawls, latest_baseline(spark, data_dir))


def refresh_changed_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a log row for each refreshed artist whose listener count drifted or tags changed."""
    return changes.refresh_existing(
        *_read_landed_crawls(spark, data_dir), _read_existing_log(spark, data_dir)
    )


REFRESH_CHANGED_ARTISTS_SQL = f"""
SELECT run_id, requested, run_ts, d.artist_name, mbid, d.listeners, playcount,
       list_sort(d.tags) AS tags, bio_summary, 'refresh' AS source, '' AS discovery_tag,
       abs(d.listeners - b.listeners) / greatest(b.listeners, 1) AS drift,
       list_sort(d.tags) IS DISTINCT FROM list_sort(b.tags) AS tags_changed
FROM ({ARTIST_DOCUMENTS_SQL}) d JOIN crawl_runs USING (run_id)
JOIN ({LATEST_BASELINE_SQL}) b ON b.name_key = lower(requested)
WHERE phase = 'refresh' AND (drift > 0.1::DOUBLE OR tags_changed)"""


def snowball_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artists each crawl discovers within its budgets, in discovery order."""
    return snowball(*_read_landed_crawls(spark, data_dir)).discovered


def ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed crawls into copies of the log and ledger, and return the new ledger rows."""
    warehouse = create_temp_warehouse(spark, data_dir, "artists_raw", "run_ledger")
    ingest_result = ingest.ingest_run(warehouse, *_read_landed_crawls(spark, data_dir))
    return ingest_result.ledger_rows.drop("elapsed_seconds", "config")


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash before the ledger write, rerun ingestion twice, and count rows per run."""
    warehouse = create_temp_warehouse(spark, data_dir, "artists_raw", "run_ledger")
    crawls, responses = _read_landed_crawls(spark, data_dir)
    ingest.append_crawl_rows(warehouse, crawls, responses)
    for _ in range(2):
        ingest.ingest_run(Warehouse(spark, warehouse.location), crawls, responses)

    source_by_column = {
        "seed_rows": CHART_SEED,
        "snowball_rows": SNOWBALL,
        "refresh_rows": REFRESH,
    }
    count_exprs = [
        count_if(col("source") == source).alias(name)
        for name, source in source_by_column.items()
    ]
    log_counts = warehouse.log.read().groupBy("run_id").agg(*count_exprs)
    ledger_counts = (
        warehouse.ledger.read().groupBy("run_id").agg(count("*").alias("ledger_rows"))
    )
    run_counts = (
        crawls.select("run_id")
        .join(log_counts, "run_id", "left")
        .join(ledger_counts, "run_id", "left")
    )
    return run_counts.fillna(0)


def nightly_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the nightly pipeline on copies of the tables and return each step's status."""
    report = nightly.nightly_run(
        spark, data_dir, create_temp_location(spark, "warehouse"), as_of
    )
    return create_literal_df(spark, report, nightly.STEP_REPORT)
