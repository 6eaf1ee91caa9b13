"""Update the attached data quality metrics incrementally after each batch.

Additive metrics, which include all standard ones, are maintained as running totals: each batch adds
the totals of its added rows and subtracts those of its removed rows. Non-additive metrics require a
full table scan.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tagflow.operators.quality import (
    CLEAN_TABLE,
    LOG_TABLE,
    AttachedMetric,
    to_metric_history,
    metric_totals,
)
from tagflow.plans.warehouse import Warehouse
from tagflow.schemas import ARTISTS_RAW, DOUBLE, LONG, STRING, columns
from tagflow.sources.run_log import RunLog
from tagflow.sources.stored import AppendLog, KeyedTable

_METRIC = ("metric_name", "table_name")
_SUMS = ("amount", "rows")
_TOTALS_SCHEMA = columns(
    metric_name=STRING, table_name=STRING, amount=DOUBLE, rows=LONG
)


class _TotalsStore:
    """Stores one table's additive metric totals and the batch or log position they reflect."""

    def __init__(self, warehouse: Warehouse, home: str, table_name: str):
        table_metrics = [m for m in warehouse.metrics if m.table_name == table_name]
        self.table_name = table_name
        self.additive = [m for m in table_metrics if m.metric.additive]
        self.others = [m for m in table_metrics if not m.metric.additive]
        self._names = sorted(f"{m.metric.name}{m.columns}" for m in self.additive)
        self._stored = KeyedTable(
            warehouse.spark, f"{home}/{table_name.lower()}", _TOTALS_SCHEMA, _METRIC
        )

    def described(self) -> str | int | None:
        """Return the table state the totals reflect, or None if the current metrics have none."""
        properties = self._stored.properties()
        return properties["state"] if properties.get("metrics") == self._names else None

    def restart(self, state: str | int, rows: DataFrame) -> None:
        if self.additive:
            self._store(state, self._over(rows))

    def advance(
        self, state: str | int, added: DataFrame, removed: DataFrame | None = None
    ) -> None:
        if self.additive:
            negated_columns = {name: -col(name) for name in _SUMS}
            decrements = (
                []
                if removed is None
                else [self._over(removed).withColumns(negated_columns)]
            )
            self._store(state, self._stored.read(), self._over(added), *decrements)

    def read(self) -> DataFrame:
        is_attached = col("metric_name").isin([m.metric.name for m in self.additive])
        return self._stored.read().filter(is_attached)

    def _over(self, rows: DataFrame) -> DataFrame:
        return metric_totals({self.table_name: rows}, self.additive)

    def _store(self, state: str | int, *partial_totals: DataFrame) -> None:
        sums = (F.sum(name).alias(name) for name in _SUMS)
        totals = (
            reduce(DataFrame.unionByName, partial_totals).groupBy(*_METRIC).agg(*sums)
        )
        self._stored.replace(
            totals, properties={"state": state, "metrics": self._names}
        )


class RunningMetrics:
    """Tracks metrics for a warehouse whose clean table is maintained by a stream.

    Totals are stored under `home`. If the stream reads a stored `log`, log metrics cover that log.
    Otherwise they cover the received rows, which are retained only as non-additive metrics require.
    """

    def __init__(self, warehouse: Warehouse, home: str, log: RunLog | None):
        self.warehouse, self.log = warehouse, log
        self._of_log = _TotalsStore(warehouse, f"{home}/metric_totals", LOG_TABLE)
        self._of_clean = _TotalsStore(warehouse, f"{home}/metric_totals", CLEAN_TABLE)
        self.log_columns = _monitored_schema(
            self._of_log.additive + self._of_log.others
        ).names
        retained_schema = _monitored_schema(self._of_log.others)
        self._retained = AppendLog(
            warehouse.spark, f"{home}/measured_rows", retained_schema
        )

    def record(
        self,
        now: datetime,
        batch: str,
        added: DataFrame,
        removed: DataFrame,
        received: DataFrame | None = None,
    ) -> None:
        """Append one measurement of every metric, once per batch.

        `added` and `removed` are the changes just committed to the clean table as `batch`. Its
        totals are recomputed from a full scan only if they do not reflect its previous state, such
        as on the first batch or after a new metric is attached.
        """
        clean = self.warehouse.clean
        totals = self._of_clean
        if clean.batches()[-2:] == [totals.described(), batch]:
            totals.advance(batch, added, removed)
        elif clean.last_batch() != totals.described():
            totals.restart(clean.last_batch(), clean.read())
        while True:
            position = self.log and self.log.position()
            try:
                log = (
                    self._stored_rows(position)
                    if self.log
                    else self._received(received, batch)
                )
                return self._append(now, batch, log)
            except Py4JJavaError:
                # Retry only if a concurrent log correction may have replaced files during the read.
                if not self.log or self.log.last_correction() <= position:
                    raise

    def _stored_rows(self, position: int) -> DataFrame:
        """Update the log totals and return the log rows up to `position`.

        New entries are added incrementally. A correction triggers a full recompute.
        """
        last_position = self._of_log.described()
        log_rows = self.log.read_entries(0, position)
        if last_position is None or last_position < self.log.last_correction():
            self._of_log.restart(position, log_rows)
        elif last_position < position:
            self._of_log.advance(
                position, self.log.read_entries(last_position, position)
            )
        return log_rows

    def _received(self, rows: DataFrame, batch: str) -> DataFrame:
        if self._of_log.described() != batch:
            self._of_log.advance(batch, rows)
        if self._of_log.others:
            self._retained.append(rows, batch)
        return self._retained.read()

    def _append(self, now: datetime, batch: str, log: DataFrame) -> None:
        totals = [self._of_log.read(), self._of_clean.read()]
        if self._of_log.others:
            totals.append(metric_totals({LOG_TABLE: log}, self._of_log.others))
        if self._of_clean.others:
            clean = self.warehouse.clean.read()
            totals.append(metric_totals({CLEAN_TABLE: clean}, self._of_clean.others))
        measurements = to_metric_history(
            reduce(DataFrame.union, totals), now, self.warehouse.metrics
        )
        self.warehouse.measurements.append(measurements.coalesce(1), batch)


def _monitored_schema(metrics: Sequence[AttachedMetric]) -> StructType:
    monitored_columns = {"run_id"} | {name for m in metrics for name in m.columns}
    return StructType(
        [field for field in ARTISTS_RAW if field.name in monitored_columns]
    )
