"""Refresh derived tables in batch mode, fully or incrementally, and record quality metrics."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tagflow.operators.cleaning import artist_key, artists_clean
from tagflow.operators.cooccurrence import tag_co_occurrence
from tagflow.operators.differences import SIGN_COLUMN
from tagflow.operators.merging import merged_catalogue
from tagflow.operators.pair_repair import meets_pair_threshold, compute_pair_updates
from tagflow.operators.quality import (
    CLEAN_TABLE,
    LOG_TABLE,
    as_expected,
    measure_tables,
)
from tagflow.plans.warehouse import Warehouse
from tagflow.sources.stored import new_batch_name

# In pair table batch names, this separator precedes the source version of the clean table.
_SOURCE_VERSION_MARKER = "-from-"


def refresh_clean(warehouse: Warehouse, log: DataFrame) -> int:
    """Rebuild the stored clean table and return its row count."""
    return warehouse.clean.replace(artists_clean(log))


def refresh_pairs(warehouse: Warehouse) -> int:
    """Rebuild the stored pair table from the stored clean table and return its row count."""
    clean = warehouse.clean
    return warehouse.pairs.replace(
        tag_co_occurrence(clean.read()), pairs_batch_name(clean.version())
    )


def repair_pairs(warehouse: Warehouse) -> int:
    """Incrementally apply clean table merges to the pair table; return the number of rows written.

    Only changed pairs are written. Falls back to a full rebuild if the pairs were not built from
    the stored clean table, or if that table has since been replaced.
    """
    clean, pairs = warehouse.clean, warehouse.pairs
    merges = clean.merges_after(pairs.last_batch().partition(_SOURCE_VERSION_MARKER)[2])
    if merges is None:
        return refresh_pairs(warehouse)
    if not merges:
        pairs.after_write()
        return 0
    changed_keys = reduce(DataFrame.union, map(clean.changes, merges)).select(
        artist_key()
    )

    def to_signed_changes(df: DataFrame, sign: int) -> DataFrame:
        projected = df.select(
            artist_key(), "tags", "listeners", lit(sign).alias(SIGN_COLUMN)
        )
        return projected.join(changed_keys, "artist_key", "left_semi")

    current = clean.read()
    changes = to_signed_changes(clean.read(before=merges[0]), -1).union(
        to_signed_changes(current, 1)
    )
    updates = compute_pair_updates(pairs.read(), changes, current)
    return pairs.merge(
        updates,
        pairs_batch_name(clean.version()),
        ~meets_pair_threshold(col("artist_count")),
    )


def pairs_batch_name(clean_version: str) -> str:
    """Return a new pair table batch name that records the source version of the clean table."""
    return new_batch_name() + _SOURCE_VERSION_MARKER + clean_version


def refresh_derived(warehouse: Warehouse, log: DataFrame) -> None:
    """Rebuild both derived tables. If interrupted, both stay readable and it is safe to rerun."""
    refresh_clean(warehouse, log)
    refresh_pairs(warehouse)


def refresh_merged(warehouse: Warehouse, log: DataFrame, documents: DataFrame) -> int:
    """Rebuild the merged catalogue from the stored clean table and return its row count."""
    return warehouse.merged.replace(
        merged_catalogue(warehouse.clean.read(), log, documents)
    )


def record_metrics(
    warehouse: Warehouse, log: DataFrame, clean: DataFrame, measured_at: datetime
) -> DataFrame:
    """Compute every attached metric, append the values to the metric history and return them."""
    history = warehouse.measurements
    batch = new_batch_name()
    measurements = measure_tables(
        {LOG_TABLE: log, CLEAN_TABLE: clean}, measured_at, warehouse.metrics
    )
    history.append(measurements.coalesce(1), batch)
    return history.read_batches([batch]).select("*", as_expected(warehouse.metrics))
