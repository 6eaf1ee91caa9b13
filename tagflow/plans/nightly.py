"""Nightly pipeline: ingest, validate inputs, rebuild tables, record metrics and validate outputs."""

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tagflow.config import DEFAULT_CRAWL, CrawlSettings
from tagflow.functions.times import instant, within
from tagflow.operators.gates import (
    FAIL,
    MAX_SUCCESS_AGE,
    PASS,
    SUCCESS,
    RowCountRule,
    duplicate_gate,
    record_count_gate,
)
from tagflow.plans.ingest import ingest_run
from tagflow.plans.refresh import record_metrics, refresh_clean, refresh_pairs
from tagflow.plans.warehouse import Warehouse
from tagflow.schemas import DOUBLE, INT, STRING, columns
from tagflow.sources.tables import scan_table

SKIPPED = "skipped"
STEP_REPORT = columns(step_no=INT, step=STRING, status=STRING, value=DOUBLE)

StepOutcome = tuple[str, float | None]


class StepResult(NamedTuple):
    """The status of a pipeline step and the value it produced or checked."""

    step_no: int
    step: str
    status: str
    value: float | None


def nightly_run(
    spark: SparkSession, data_dir: str, location: str, run_time: datetime
) -> list[StepResult]:
    """Run the nightly pipeline on the tables in `location`, for the crawls landed in `data_dir`.

    The first run bootstraps the log, the ledger and the metric history from `data_dir`.
    """
    warehouse = Warehouse(spark, location)
    warehouse.load(data_dir, "artists_raw", "run_ledger", "metric_results")
    return run_steps(warehouse, data_dir, run_time)


def run_steps(
    warehouse: Warehouse,
    data_dir: str,
    run_time: datetime,
    settings: CrawlSettings = DEFAULT_CRAWL,
) -> list[StepResult]:
    """Run the steps in order, continuing on warnings and skipping the rest after a failure.

    Every step is safe to retry, so an interrupted run can be resumed by rerunning it.
    """
    spark = warehouse.spark

    def ingest() -> StepOutcome:
        landed = [
            scan_table(spark, data_dir, name)
            for name in ("crawl_runs", "api_responses")
        ]
        return PASS, ingest_run(warehouse, *landed, settings).log_rows

    def check_record_count() -> StepOutcome:
        rule = warehouse.row_rules.get("artists_raw", RowCountRule())
        result = record_count_gate(warehouse.log.read(), rule).first()
        return result.status, result.record_count

    def check_freshness() -> StepOutcome:
        is_recent = within(col("run_ts"), instant(run_time), MAX_SUCCESS_AGE)
        success_count = (
            warehouse.ledger.read()
            .filter((col("status") == SUCCESS) & is_recent)
            .count()
        )
        return PASS if success_count else FAIL, success_count

    def collect_metrics() -> StepOutcome:
        record_metrics(
            warehouse, warehouse.log.read(), warehouse.clean.read(), run_time
        )
        return PASS, len(warehouse.metrics)

    def check_duplicates() -> StepOutcome:
        result = duplicate_gate(warehouse.measurements.read()).first()
        return result.status, result.value

    steps: dict[str, Callable[[], StepOutcome]] = {
        "ingest": ingest,
        "record_count": check_record_count,
        "freshness": check_freshness,
        "refresh_clean": lambda: (PASS, refresh_clean(warehouse, warehouse.log.read())),
        "refresh_pairs": lambda: (PASS, refresh_pairs(warehouse)),
        "measure": collect_metrics,
        "duplicates": check_duplicates,
    }
    report: list[StepResult] = []
    for step_no, (name, run_step) in enumerate(steps.items(), start=1):
        status, value = (SKIPPED, None) if has_failed(report) else run_step()
        report.append(StepResult(step_no, name, status, value))
    return report


def has_failed(report: Sequence[StepResult]) -> bool:
    """Return whether any step failed."""
    return any(step.status == FAIL for step in report)
