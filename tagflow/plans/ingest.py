"""Ingest landed crawls, with their ledger rows, and staged batches into the log.

The log and the ledger cannot be written atomically. Ledger rows are therefore first saved as a
write-ahead record (a receipt), named after the log batch they describe. The next run commits any
receipts whose log batch exists, so a crawl is never compared with its own rows or written twice.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, to_json, when

from tagflow.config import CHART_SEED, DEFAULT_CRAWL, REFRESH, SNOWBALL, CrawlSettings
from tagflow.operators.changes import refresh_existing
from tagflow.operators.gates import SUCCESS
from tagflow.operators.snowball import snowball
from tagflow.operators.timing import elapsed_seconds
from tagflow.plans.warehouse import Warehouse
from tagflow.schemas import ARTISTS_RAW, RUN_LEDGER
from tagflow.session import run_concurrently
from tagflow.sources.scratch import materialize, write_scratch
from tagflow.sources.staging import filter_accepted_rows, conform_rows
from tagflow.sources.stored import AppendLog, new_batch_name


@dataclass(frozen=True)
class IngestResult:
    """The number of log rows and the ledger rows added by an ingestion."""

    log_rows: int
    ledger_rows: DataFrame


@dataclass(frozen=True)
class AppendResult:
    """Counts of written and discarded rows for a staged batch."""

    written: int
    discarded: int


def ingest_run(
    warehouse: Warehouse,
    crawls: DataFrame,
    responses: DataFrame,
    settings: CrawlSettings = DEFAULT_CRAWL,
) -> IngestResult:
    """Recover any interrupted ingestion, then ingest every crawl that is not in the ledger."""
    committed_batches = append_runs(warehouse)
    log_rows = append_crawl_rows(warehouse, crawls, responses, settings)
    committed_batches += append_runs(warehouse)
    return IngestResult(log_rows, warehouse.ledger.read_batches(committed_batches))


def append_crawl_rows(
    warehouse: Warehouse,
    crawls: DataFrame,
    responses: DataFrame,
    settings: CrawlSettings = DEFAULT_CRAWL,
) -> int:
    """Ingestion phase 1: write the receipt, then the log rows, and return the log row count."""
    pending = write_scratch(crawls.join(warehouse.ledger.read(), "run_id", "left_anti"))
    if not pending.count:
        return 0
    log = warehouse.log.read()
    drift_pct = settings.listener_drift_pct
    traversal, refreshed = run_concurrently(
        warehouse.spark,
        lambda: snowball(pending.rows, responses, settings),
        lambda: materialize(refresh_existing(pending.rows, responses, log, drift_pct)),
    )
    staged = write_scratch(
        union_run_rows(refreshed, traversal.seed_rows, traversal.discovered)
    )
    summary = run_summary(
        pending.rows, responses, staged.rows, traversal.queued, settings
    )
    batch = new_batch_name()
    _receipt_log(warehouse).append(summary, batch)
    return warehouse.log.append(staged.rows, batch)


def append_runs(warehouse: Warehouse) -> list[str]:
    """Ingestion phase 2: commit receipts whose log rows exist, and return their batch names."""
    receipts = _receipt_log(warehouse)
    ledger = warehouse.ledger
    committed_batches = []
    for batch in sorted(set(receipts.batches()) - set(ledger.batches())):
        runs = receipts.read_batches([batch])
        if not warehouse.log.has_batch(batch):
            runs = runs.filter(col("rows_written") == 0).join(
                ledger.read(), "run_id", "left_anti"
            )
        if ledger.append(runs, batch):
            committed_batches.append(batch)
    return committed_batches


def union_run_rows(
    refreshed: DataFrame, seeds: DataFrame, discovered: DataFrame
) -> DataFrame:
    """Union the three sources in the log's schema. An artist may appear in more than one source."""
    dfs = [df.select(ARTISTS_RAW.names) for df in (refreshed, seeds, discovered)]
    return dfs[0].union(dfs[1]).union(dfs[2]).withColumn("tags", to_json("tags"))


def run_summary(
    crawls: DataFrame,
    responses: DataFrame,
    log_rows: DataFrame,
    queued: DataFrame,
    settings: CrawlSettings,
) -> DataFrame:
    """Build one ledger row per crawl.

    `new_artists_added` counts every seed and snowball row, including existing artists, and
    `artists_seen_total` counts an emitted artist twice: once as queued and once as written.
    `elapsed_seconds` is the time from the crawl's start to its last fetch attempt.
    """
    sources = (REFRESH, CHART_SEED, SNOWBALL)
    fetched = responses.select("run_id", "fetched_at")
    events = log_rows.select("run_id", "source").unionByName(
        fetched, allowMissingColumns=True
    )
    counts = events.groupBy("run_id").agg(
        F.max("fetched_at").alias("ended"),
        *(count_if(col("source") == source).alias(source) for source in sources),
    )
    added = col(CHART_SEED) + col(SNOWBALL)
    written = added + col(REFRESH)
    return (
        crawls.join(counts, "run_id", "left")
        .join(queued, "run_id", "left")
        .fillna(0)
        .select(
            "run_id",
            "run_ts",
            when(written > 0, SUCCESS).otherwise("empty").alias("status"),
            written.alias("rows_written"),
            added.alias("new_artists_added"),
            col(REFRESH).alias("updates_written"),
            (col("artists_queued") + col(SNOWBALL)).alias("artists_seen_total"),
            col("tags_queued").alias("tags_discovered"),
            elapsed_seconds("run_ts", "ended").alias("elapsed_seconds"),
            _config_json(settings).alias("config"),
        )
    )


def append_observations(
    log: AppendLog, staged: DataFrame, batch: str | None = None
) -> AppendResult:
    """Append staged rows that conform to the log's schema. No-op if `batch` already exists."""
    if batch and log.has_batch(batch):
        return AppendResult(written=0, discarded=0)
    reject_metrics = Observation()
    conformed = conform_rows(staged).observe(
        reject_metrics, count("reject_reason").alias("discarded")
    )
    written = log.append(filter_accepted_rows(conformed), batch)
    return AppendResult(written, reject_metrics.get["discarded"])


def _receipt_log(warehouse: Warehouse) -> AppendLog:
    return AppendLog(
        warehouse.spark, warehouse.state_path("ingest_receipts"), RUN_LEDGER
    )


def _config_json(settings: CrawlSettings) -> Column:
    # Keys used for a run's settings in the ledger's `config` column.
    config = {
        "RUN_TIME_LIMIT_S": settings.run_time_limit_s,
        "MAX_NEW_ARTISTS": col("max_new_artists"),
        "MAX_TAGS": col("max_tags"),
        "MIN_LISTENERS": settings.min_listeners,
        "REFRESH_SAMPLE_SIZE": settings.refresh_sample_size,
        "LISTENER_DRIFT_PCT": settings.listener_drift_pct,
        "TOP_ARTISTS_PAGES": settings.top_artists_pages,
        "TOP_TAGS_PAGES": settings.top_tags_pages,
        "ARTISTS_PER_TAG": settings.artists_per_tag,
    }
    return to_json(struct(*(lit(value).alias(key) for key, value in config.items())))
