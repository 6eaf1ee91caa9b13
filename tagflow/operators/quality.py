"""Data quality metric definitions, table bindings and evaluation."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    isnan,
    lit,
    max_by,
    struct,
    upper,
    when,
)

from tagflow.config import CHART_SEED, NICHE
from tagflow.functions.measures import popularity_tier, safe_percent
from tagflow.functions.tags import is_empty_json_array
from tagflow.functions.text import has_text
from tagflow.functions.times import instant
from tagflow.operators.series import Series

# Names of the log and the clean table as recorded in the metric history.
LOG_TABLE = "ARTISTS_RAW"
CLEAN_TABLE = "ARTISTS_CLEAN"
MONITORED_TABLES = (LOG_TABLE, CLEAN_TABLE)

MAX_NICHE_RATE = 80


def _at_most_zero(value: Column) -> Column:
    return value <= 0


@dataclass(frozen=True)
class Metric:
    """A numeric data quality metric over table columns.

    `aggregate` takes the columns positionally and returns an aggregate expression. If set,
    `prepare` groups or filters the input first, and `aggregate` receives its output columns.
    An `additive` metric can be aggregated per partition and then summed.
    A `percent` metric aggregates to a row count, which is reported as a percentage of all rows.
    """

    name: str
    aggregate: Callable[..., Column]
    expected: Callable[[Column], Column] = _at_most_zero
    prepare: Callable[[DataFrame], DataFrame] | None = None
    additive: bool = False
    percent: bool = False

    def on(self, table_name: str, *columns: str) -> "AttachedMetric":
        """Attach the metric to columns of a table."""
        return AttachedMetric(self, table_name, columns)


@dataclass(frozen=True)
class AttachedMetric:
    """A metric bound to the columns of one table."""

    metric: Metric
    table_name: str
    columns: tuple[str, ...]


def _count_rows_per_name(names: DataFrame) -> DataFrame:
    return names.groupBy(upper(names[0])).count().select("count")


# The four standard metrics, named as they appear in the metric history.
BLANK_NAMES = Metric(
    "DMF_NULL_ARTIST_NAME", lambda name: count_if(~has_text(name)), additive=True
)
DUPLICATE_NAMES = Metric(
    "DMF_DUPLICATE_ARTISTS",
    lambda count: count_if(count > 1),
    prepare=_count_rows_per_name,
)
UNTAGGED_NON_SEEDS = Metric(
    "DMF_UNTAGGED_NON_SEEDS",
    lambda tag_count, source: count_if((tag_count == 0) & (source != CHART_SEED)),
    additive=True,
)
NICHE_RATE = Metric(
    "DMF_NICHE_RATE",
    lambda tier: count_if(tier == NICHE),
    expected=lambda rate: rate < MAX_NICHE_RATE,
    additive=True,
    percent=True,
)

STANDARD_METRICS = (
    BLANK_NAMES.on(LOG_TABLE, "artist_name"),
    # A name never spans partitions of the clean table, so its duplicate counts are additive.
    replace(DUPLICATE_NAMES, additive=True).on(CLEAN_TABLE, "artist_name"),
    UNTAGGED_NON_SEEDS.on(CLEAN_TABLE, "tag_count", "source"),
    NICHE_RATE.on(CLEAN_TABLE, "popularity_tier"),
)


def measure_tables(
    tables: Mapping[str, DataFrame],
    measured_at: datetime,
    attached: Sequence[AttachedMetric] = STANDARD_METRICS,
) -> DataFrame:
    """Evaluate each attached metric on its full table and return one history row per metric."""
    return to_metric_history(metric_totals(tables, attached), measured_at, attached)


def to_metric_history(
    totals: DataFrame, measured_at: datetime, attached: Sequence[AttachedMetric]
) -> DataFrame:
    """Convert the output of `metric_totals` to the metric history schema."""
    value = amount = col("amount")
    for binding in attached:
        if binding.metric.percent:
            is_metric = col("metric_name") == binding.metric.name
            percent = safe_percent(amount.cast("long"), col("rows")).cast("double")
            value = when(
                is_metric & (col("table_name") == binding.table_name), percent
            ).otherwise(value)
    return totals.select(
        "metric_name",
        "table_name",
        value.alias("value"),
        instant(measured_at).alias("measurement_time"),
    )


def metric_totals(
    tables: Mapping[str, DataFrame], attached: Sequence[AttachedMetric]
) -> DataFrame:
    """Compute each attached metric's aggregate (`amount`) and input row count (`rows`).

    Metrics without a `prepare` step share a single scan of their table.
    """
    totals = []
    for table_name in dict.fromkeys(binding.table_name for binding in attached):
        table = tables[table_name]
        shared_scan_metrics = []
        for binding in attached:
            if binding.table_name != table_name:
                continue
            if binding.metric.prepare is None:
                shared_scan_metrics.append((binding.metric, binding.columns))
            else:
                prepared = binding.metric.prepare(table.select(*binding.columns))
                totals.append(
                    _aggregate_metrics(
                        prepared, table_name, [(binding.metric, prepared.columns)]
                    )
                )
        if shared_scan_metrics:
            totals.append(_aggregate_metrics(table, table_name, shared_scan_metrics))
    return reduce(DataFrame.unionByName, totals)


def _aggregate_metrics(
    df: DataFrame, table_name: str, metrics: Sequence[tuple[Metric, Sequence[str]]]
) -> DataFrame:
    results = [
        struct(
            lit(metric.name).alias("metric_name"),
            lit(table_name).alias("table_name"),
            metric.aggregate(*map(col, columns)).cast("double").alias("amount"),
            F.count("*").alias("rows"),
        )
        for metric, columns in metrics
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))


def quality_metrics_by_run(log: DataFrame) -> DataFrame:
    """Compute the four standard metrics over each run's raw rows."""
    tag_count = when(is_empty_json_array(col("tags")), 0)
    per_name = log.groupBy("run_id", upper("artist_name")).agg(
        F.count("*").alias("rows"),
        BLANK_NAMES.aggregate(col("artist_name")).alias("blank"),
        UNTAGGED_NON_SEEDS.aggregate(tag_count, col("source")).alias("untagged"),
        count_if(popularity_tier(col("listeners")) == NICHE).alias("niche"),
    )
    return per_name.groupBy("run_id").agg(
        F.sum("rows").alias("row_count"),
        F.sum("blank").alias("blank_names"),
        DUPLICATE_NAMES.aggregate(col("rows")).alias("duplicate_names"),
        F.sum("untagged").alias("untagged_non_seeds"),
        safe_percent(F.sum("niche"), F.sum("rows")).alias("niche_rate"),
    )


def as_expected(attached: Sequence[AttachedMetric]) -> Column:
    """Return whether a history row meets its expectation. Unknown metrics must not exceed 0."""
    value = col("value")
    expectations = [
        when(col("metric_name") == binding.metric.name, binding.metric.expected(value))
        for binding in attached
    ]
    return coalesce(*expectations, _at_most_zero(value)).alias("as_expected")


def latest_measurements(
    results: DataFrame, attached: Sequence[AttachedMetric] = STANDARD_METRICS
) -> DataFrame:
    """Return the latest `value` per metric and table, with an `as_expected` flag."""
    latest_value = F.max(struct("measurement_time", "value"))["value"].alias("value")
    latest = results.groupBy("metric_name", "table_name").agg(latest_value)
    return latest.select("*", as_expected(attached))


def metric_breaches(
    results: DataFrame, attached: Sequence[AttachedMetric] = STANDARD_METRICS
) -> DataFrame:
    """Find contiguous periods in which a metric on a monitored table failed its expectation."""
    series_keys = ["table_name", "metric_name"]
    value = col("value")
    is_monitored = col("table_name").isin(*{binding.table_name for binding in attached})
    measurements = (
        results.filter(is_monitored & value.isNotNull() & ~isnan(value))
        .groupBy(*series_keys, "measurement_time")
        .agg(bool_or(~as_expected(attached)).alias("bad"), F.max(value).alias("value"))
    )
    return (
        Series(series_keys, "measurement_time")
        .number_stretches(measurements, "bad")
        .filter("bad")
        .groupBy(*series_keys, "stretch_no")
        .agg(
            F.min("measurement_time").alias("started_at"),
            F.max("measurement_time").alias("last_bad_at"),
            max_by("next_time", "measurement_time").alias("resolved_at"),
            F.count("*").alias("bad_times"),
            F.max(value).alias("worst_value"),
        )
        .drop("stretch_no")
    )
