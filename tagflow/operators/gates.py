"""Data quality gates that decide whether a run can proceed. Each returns a DataFrame."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    date_from_unix_date,
    desc,
    desc_nulls_last,
    explode,
    isnan,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from tagflow.functions.times import (
    DAY,
    instant,
    period_index,
    shift_timestamp,
    utc_date,
    utc_midnight,
    within,
)
from tagflow.operators.quality import DUPLICATE_NAMES, MONITORED_TABLES
from tagflow.operators.skew import top_per_group
from tagflow.schemas import METRIC_RESULTS

PASS = "pass"
WARN = "warn"
FAIL = "fail"

SUCCESS = "success"
MAX_SUCCESS_AGE = timedelta(hours=24)
RECENT_MEASUREMENTS = 20


@dataclass(frozen=True)
class RowCountRule:
    """Inclusive row count bounds. Violating a hard bound fails; violating a soft bound warns."""

    minimum: int | None = None
    maximum: int | None = None
    soft_minimum: int | None = None
    soft_maximum: int | None = None

    def status(self, count: Column) -> Column:
        """Return the pass, warn or fail status for a row count."""

        def is_out_of_bounds(lower: int | None, upper: int | None) -> Column:
            return (count < lit(lower)) | (count > lit(upper))

        return (
            when(is_out_of_bounds(self.minimum, self.maximum), FAIL)
            .when(is_out_of_bounds(self.soft_minimum, self.soft_maximum), WARN)
            .otherwise(PASS)
        )


STANDARD_ROW_RULES = {"artists_raw": RowCountRule(minimum=1)}


def record_count_gate(table: DataFrame, rule: RowCountRule | None) -> DataFrame:
    """Return one row with the record count, column count and `status` (`no_rule` if no rule)."""
    count = F.count("*")
    return table.agg(
        count.alias("record_count"),
        lit(len(table.columns)).alias("column_count"),
        (rule.status(count) if rule else lit("no_rule")).alias("status"),
    )


def profile_tables(
    tables: Mapping[str, DataFrame],
    rules: Mapping[str, RowCountRule] = STANDARD_ROW_RULES,
) -> DataFrame:
    """Return the size of each named table and the status of its row count rule."""
    profiles = [
        record_count_gate(table, rules.get(name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def freshness_gate(
    ledger: DataFrame,
    check_times: Sequence[datetime],
    max_age: timedelta = MAX_SUCCESS_AGE,
) -> DataFrame:
    """Report, for each check time, whether ingestion succeeded within `max_age` and in which run."""
    success = when(col("status") == SUCCESS, struct("run_ts", "run_id"))
    latest = ledger.agg(
        F.max(success).alias("success"), F.max("run_ts").alias("last_run_ts")
    )
    is_fresh = within(col("success.run_ts"), col("checked_at"), max_age)
    reason = (
        when(is_fresh, "fresh")
        .when(isnull("last_run_ts"), "empty_ledger")
        .otherwise("no_recent_success")
    )
    return latest.withColumn(
        "checked_at", explode(array(*map(instant, check_times)))
    ).select(
        "checked_at",
        when(is_fresh, PASS).otherwise(FAIL).alias("status"),
        reason.alias("reason"),
        when(is_fresh, col("success.run_ts")).alias("success_ts"),
        when(is_fresh, col("success.run_id")).alias("success_run_id"),
        "last_run_ts",
    )


def recent_metrics(metrics: DataFrame, count: int = RECENT_MEASUREMENTS) -> DataFrame:
    """Return the latest measurements of the log and the clean table, with their recency `rank`."""
    latest = _filter_monitored_tables(metrics).orderBy(*_newest_first()).limit(count)
    rank = row_number().over(Window.orderBy(*_newest_first()))
    return latest.select(rank.alias("rank"), *METRIC_RESULTS.names)


def duplicate_gate(metrics: DataFrame) -> DataFrame:
    """Return one status row, failing if the latest duplicate count in `recent_metrics` exceeds 0.

    Having no measurements at all is a warning, so that a new deployment is not blocked.
    """
    duplicate_metric = max_by(struct("value", "measurement_time"), -_duplicate_rank())
    summary = recent_metrics(metrics).agg(
        F.count("*").alias("rows"), duplicate_metric.alias("reading")
    )
    is_empty = col("rows") == 0
    has_duplicates = _has_duplicates(col("reading.value"))
    reason = (
        when(is_empty, "no_results")
        .when(isnull("reading"), "not_measured")
        .when(has_duplicates, "duplicates")
        .otherwise("no_duplicates")
    )
    status = _duplicate_status(col("rows"), col("reading.value"))
    return summary.select(status.alias("status"), reason.alias("reason"), "reading.*")


def gate_history(
    ledger: DataFrame, metrics: DataFrame, check_time: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Backfill the freshness and duplicate gates for each past day, as of `check_time` UTC.

    Rows are pre-aggregated by the first daily check that can see them, so the ordered window scans
    only one row per calendar day.
    """

    def get_first_check_day(time_column: str) -> Column:
        offset = DAY - check_time - timedelta(microseconds=1)
        return utc_date(shift_timestamp(time_column, offset)).alias("check_day")

    timestamps = ledger.select("run_ts").union(metrics.select("measurement_time"))
    epoch_day = period_index("run_ts", DAY).cast("int")
    day_range = timestamps.agg(
        sequence(F.min(epoch_day), F.max(epoch_day)).alias("numbers")
    )
    date_spine = day_range.select(explode("numbers").alias("number")).select(
        date_from_unix_date("number").alias("check_day")
    )
    daily_successes = (
        ledger.filter(col("status") == SUCCESS)
        .groupBy(get_first_check_day("run_ts"))
        .agg(F.max("run_ts").alias("success_ts"))
    )
    measurements = _filter_monitored_tables(metrics).withColumn(
        "check_day", get_first_check_day("measurement_time")
    )
    daily_metrics = (
        top_per_group(measurements, ["check_day"], _newest_first(), RECENT_MEASUREMENTS)
        .groupBy("check_day")
        .agg(
            F.count("*").alias("rows"),
            F.min(_duplicate_rank()).alias("rank"),
            min_by("value", _duplicate_rank()).alias("value"),
        )
    )

    # Forward-fill each duplicate count until it drops out of the latest RECENT_MEASUREMENTS rows.
    cumulative_window = Window.orderBy("check_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    duplicate_metric = when(isnotnull("rank"), struct("known_rows", "rank", "value"))
    daily = (
        date_spine.join(daily_successes, "check_day", "left")
        .join(daily_metrics, "check_day", "left")
        .withColumn(
            "known_rows", F.sum(coalesce("rows", lit(0))).over(cumulative_window)
        )
        .withColumn(
            "reading", last(duplicate_metric, ignorenulls=True).over(cumulative_window)
        )
        .withColumn("last_success_ts", F.max("success_ts").over(cumulative_window))
    )
    current_rank = col("reading.rank") + col("known_rows") - col("reading.known_rows")
    duplicate_count = when(current_rank <= RECENT_MEASUREMENTS, col("reading.value"))
    checked_at = shift_timestamp(utc_midnight("check_day"), check_time)
    is_fresh = within(col("last_success_ts"), checked_at, MAX_SUCCESS_AGE)
    freshness_status = when(is_fresh, PASS).otherwise(FAIL)
    duplicate_status = _duplicate_status(col("known_rows"), duplicate_count)
    return daily.select(
        "check_day",
        "last_success_ts",
        freshness_status.alias("freshness"),
        duplicate_status.alias("duplicates"),
        duplicate_count.alias("duplicate_value"),
        ((freshness_status == FAIL) | (duplicate_status == FAIL)).alias("blocked"),
    )


def _filter_monitored_tables(metrics: DataFrame) -> DataFrame:
    return metrics.filter(col("table_name").isin(*MONITORED_TABLES))


def _newest_first() -> list[Column]:
    return [
        desc("measurement_time"),
        asc("metric_name"),
        asc("table_name"),
        desc_nulls_last("value"),
    ]


def _duplicate_rank() -> Column:
    return when(col("metric_name") == DUPLICATE_NAMES.name, col("rank"))


def _has_duplicates(value: Column) -> Column:
    return (value > 0) & ~isnan(value)


def _duplicate_status(measurement_count: Column, value: Column) -> Column:
    return (
        when(measurement_count == 0, WARN)
        .when(_has_duplicates(value), FAIL)
        .otherwise(PASS)
    )
