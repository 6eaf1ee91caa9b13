"""Retract runs from the log or restore them, and repair the downstream tables.

Only the log parts that contain the runs are rewritten, and only the affected artists and pairs are
recomputed. Rows are quarantined before they are deleted from a table, and the log is updated
atomically, so a job interrupted at any point can be completed by rerunning it.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    octet_length,
    struct,
)

from tagflow.operators.cleaning import (
    artist_key,
    build_clean_without_text,
    with_derived_columns,
    get_latest_per_artist,
    is_tagged_or_seed,
    filter_valid_observations,
)
from tagflow.operators.cooccurrence import tag_co_occurrence
from tagflow.operators.skew import prefilter, auto_salted_join
from tagflow.plans.embeddings import (
    restorable_vectors,
    quarantine_vectors,
    restore_vectors,
)
from tagflow.plans.ingest import append_runs
from tagflow.plans.refresh import repair_pairs
from tagflow.plans.warehouse import LISTENER_COLUMNS, CLEAN, PAIRS, Warehouse
from tagflow.schemas import STRING, VECTOR, columns
from tagflow.sources.scratch import materialize, write_scratch
from tagflow.sources.stored import new_batch_name
from tagflow.sources.tables import create_literal_df
from tagflow.streaming.follower import LogFollower

MAX_LISTED_RUNS = 1_000
MAX_BROADCAST_KEY_BYTES = 32 * 1024 * 1024

_BYTES_PER_RUN = 32

logger = logging.getLogger(__name__)


class IncompleteRetractionError(RuntimeError):
    """A retraction was interrupted, so some quarantined rows are still in the log."""


class _RunFilter:
    """Filters log and vector rows by a set of run IDs.

    Up to `MAX_LISTED_RUNS` IDs use an IN predicate, which lets Parquet skip row groups. Sets within
    `MAX_BROADCAST_KEY_BYTES` use a broadcast join. Larger sets use a join that salts skewed runs.
    """

    def __init__(self, ids: DataFrame):
        size_bytes = F.sum(octet_length("run_id") + _BYTES_PER_RUN)
        staged_ids = write_scratch(ids.dropna().distinct(), size=size_bytes)
        self._ids, self._listed = staged_ids.rows, None
        self._is_small = (staged_ids.measured["size"] or 0) <= MAX_BROADCAST_KEY_BYTES
        if self._is_small and staged_ids.count <= MAX_LISTED_RUNS:
            self._listed = [row.run_id for row in staged_ids.rows.collect()]

    def own(self, rows: DataFrame, column: str = "run_id") -> DataFrame:
        """Return the rows written by these runs."""
        return self._join(rows, column, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the log rows written by all other runs."""
        return self._join(rows, "run_id", "left_anti")

    def _join(self, rows: DataFrame, column: str, how: str) -> DataFrame:
        if self._listed is not None:
            is_match = col(column).isin(self._listed)
            return rows.filter(is_match if how == "left_semi" else ~is_match)
        ids = self._ids.toDF(column)
        if self._is_small:
            joined = rows.join(broadcast(ids), column, how)
        else:
            joined = auto_salted_join(
                rows, ids, [column], spread_by="artist_name", how=how
            )
        return joined.select(rows.columns)


def retract_runs(
    warehouse: Warehouse, run_ids: Collection[str] | None = None
) -> DataFrame:
    """Retract runs (by default, all missing from the ledger) and return change counts per table.

    Their log rows and the vectors built from them move to the quarantine tables. The derived tables
    fall back to older records, so artists or pairs can reappear. A derived table maintained by an
    active stream is repaired by that stream's next batch and is omitted from the result.
    """
    chosen = (
        _crashed_runs(warehouse)
        if run_ids is None
        else _run_ids_to_df(warehouse, run_ids)
    )
    return _apply_with_repairs(warehouse, partial(_remove_runs, warehouse, chosen))


def restore_runs(
    warehouse: Warehouse, run_ids: Collection[str] | DataFrame | None = None
) -> DataFrame:
    """Restore retracted runs (by default, all) and return the same counts as `retract_runs`.

    Their rows are appended to the log, so every stream picks them up. Runs not in quarantine are
    ignored. A vector is restored only if its artist name has no newer vector and the table's
    encoder is unchanged; the next merge embeds the rest. Quarantined rows are retained as history.
    """
    if _incomplete_batches(warehouse):
        raise IncompleteRetractionError(
            f"finish the retraction in {warehouse.location} first"
        )
    if run_ids is None:
        vector_run_ids = warehouse.retracted_vectors.read().select("source_run_id")
        run_ids = warehouse.retracted_rows.read().select("run_id").union(vector_run_ids)
    return _apply_with_repairs(
        warehouse,
        partial(_reinsert_runs, warehouse, _run_ids_to_df(warehouse, run_ids)),
    )


def quarantined_rows(warehouse: Warehouse) -> DataFrame:
    """Return the retracted log rows not yet restored, with their batch name as `retraction`.

    A restoration is recorded first, but only takes effect once its batch is committed to the log.
    """
    committed_batches = set(warehouse.restorations.batches()) & set(
        warehouse.log.batches()
    )
    restored = warehouse.restorations.read_batches(sorted(committed_batches))
    rows = warehouse.retracted_rows.with_batches().withColumnRenamed(
        "batch", "retraction"
    )
    return auto_salted_join(
        rows, restored, restored.columns, spread_by="artist_name", how="left_anti"
    )


def _apply_with_repairs(
    warehouse: Warehouse, change: Callable[[Collection[str]], None]
) -> DataFrame:
    """Apply `change` and return change counts per table.

    `change` must repair the derived tables passed to it. Log followers repair the others.
    """
    base_tables = {
        "artists_raw": warehouse.log,
        "artist_embeddings": warehouse.embeddings,
    }
    counts_before = {name: table.read().count() for name, table in base_tables.items()}
    before = {
        name: table.read().drop("avg_listeners")
        for name, table in warehouse.derived.items()
    }
    followers = {
        name: LogFollower.keeping(warehouse, name) for name in warehouse.derived
    }
    tables_to_repair = [
        name
        for name, table in warehouse.derived.items()
        if table.exists() and not followers[name]
    ]

    change(tables_to_repair)
    for follower in {tuple(f.tables): f for f in followers.values() if f}.values():
        if follower.is_live():
            logger.warning(
                "a live stream will repair %s", " and ".join(follower.tables)
            )
            before = {
                name: rows
                for name, rows in before.items()
                if name not in follower.tables
            }
        else:
            follower.catch_up()

    diffs = {
        name: _row_count_diff(counts_before[name], table.read())
        for name, table in base_tables.items()
    }
    for name, rows in before.items():
        table = warehouse.derived[name]
        diffs[name] = _keyed_diff_counts(
            rows, table.read(), table.key, LISTENER_COLUMNS[name]
        )
    summaries = [
        diff.select(lit(name).alias("table_name"), "*") for name, diff in diffs.items()
    ]
    return materialize(reduce(DataFrame.unionByName, summaries))


def _remove_runs(
    warehouse: Warehouse, chosen: DataFrame, tables: Collection[str]
) -> None:
    """Remove runs from the embeddings, then the given derived tables, and finally the log."""
    log = warehouse.log
    quarantine = warehouse.retracted_rows
    position = log.position()
    pending_batches = _incomplete_batches(warehouse)
    already_quarantined = quarantine.read_batches(pending_batches)
    run_filter = _RunFilter(chosen.union(already_quarantined.select("run_id")))

    parts = [
        row.part
        for row in run_filter.own(log.with_parts()).select("part").distinct().collect()
    ]
    part_rows = log.with_parts().filter(col("part").isin(parts)).drop("part")
    retracted = run_filter.own(part_rows)
    to_quarantine = (
        retracted.exceptAll(already_quarantined) if pending_batches else retracted
    )
    quarantine.append(to_quarantine, _attempt_prefix(warehouse) + new_batch_name())

    if warehouse.embeddings.exists():
        vectors = run_filter.own(warehouse.embeddings.read(), "source_run_id")
        quarantine_vectors(warehouse.retracted_vectors, warehouse.embeddings, vectors)
        tombstones = vectors.withColumn("bio_embedding", lit(None).cast(VECTOR))
        warehouse.embeddings.merge(tombstones, deleted=lit(True))
    if not parts:
        log.after_write()
        return

    remaining = run_filter.others(log.read())
    latest_records = write_scratch(_latest_remaining_records(retracted, remaining))
    _repair_derived_tables(warehouse, tables, latest_records.rows, remaining)
    log.correct(parts, run_filter.others(part_rows), latest_records.rows, at=position)
    latest_records.discard()


def _reinsert_runs(
    warehouse: Warehouse, chosen: DataFrame, tables: Collection[str]
) -> None:
    """Restore runs to the embeddings, then the log, and finally the given derived tables."""
    log = warehouse.log
    run_filter = _RunFilter(chosen)
    batch = f"restored-{new_batch_name()}"
    if warehouse.embeddings.exists():
        compatible_vectors = restorable_vectors(
            warehouse.retracted_vectors, warehouse.embeddings
        )
        restore_vectors(
            warehouse.embeddings, run_filter.own(compatible_vectors, "source_run_id")
        )

    to_restore = run_filter.own(quarantined_rows(warehouse))
    if warehouse.restorations.append(
        to_restore.select("retraction", "run_id").distinct(), batch
    ):
        log.append(to_restore, batch)
    else:
        log.after_write()
    if tables:
        # Include rows that are already restored, since a previous attempt may have stopped here.
        restored = run_filter.own(warehouse.retracted_rows.read())
        _repair_derived_tables(
            warehouse,
            tables,
            _latest_remaining_records(restored, log.read()),
            log.read(),
        )


def _repair_derived_tables(
    warehouse: Warehouse,
    tables: Collection[str],
    latest_records: DataFrame,
    log: DataFrame,
) -> None:
    """Sync the given derived tables with `log`, using the affected artists' latest records."""
    if CLEAN in tables:
        warehouse.clean.merge(
            with_derived_columns(latest_records), deleted=~is_tagged_or_seed()
        )
        if PAIRS in tables:
            repair_pairs(warehouse)
    elif PAIRS in tables:
        warehouse.pairs.replace(tag_co_occurrence(build_clean_without_text(log)))


def _attempt_prefix(warehouse: Warehouse) -> str:
    return f"after{warehouse.log.last_correction()}-"


def _incomplete_batches(warehouse: Warehouse) -> list[str]:
    """Return the quarantine batches whose rows have not yet been removed from the log."""
    prefix = _attempt_prefix(warehouse)
    return [
        name for name in warehouse.retracted_rows.batches() if name.startswith(prefix)
    ]


def _latest_remaining_records(changed_rows: DataFrame, log: DataFrame) -> DataFrame:
    """Return each affected artist's latest valid log record, or else a name-only placeholder."""
    artist_names = (
        filter_valid_observations(changed_rows)
        .groupBy(artist_key())
        .agg(F.min("artist_name"))
    )
    affected_artists = write_scratch(artist_names.toDF("artist_key", "any_name"))
    keys = affected_artists.rows.select("artist_key")
    candidates = prefilter(
        filter_valid_observations(log), artist_key(), keys, affected_artists.count
    )
    latest_records = affected_artists.rows.join(
        get_latest_per_artist(candidates), "artist_key", "left"
    )
    name = coalesce("artist_name", "any_name")
    return latest_records.withColumn("artist_name", name).fillna({"source_rank": 0})


def _run_ids_to_df(
    warehouse: Warehouse, run_ids: Collection[str] | DataFrame
) -> DataFrame:
    if isinstance(run_ids, DataFrame):
        return run_ids.select("run_id")
    return create_literal_df(
        warehouse.spark, [(run_id,) for run_id in run_ids], columns(run_id=STRING)
    )


def _crashed_runs(warehouse: Warehouse) -> DataFrame:
    # Write pending ledger rows first, so that otherwise complete runs are not treated as crashed.
    append_runs(warehouse)
    logged_run_ids = warehouse.log.read().select("run_id").distinct()
    return logged_run_ids.join(warehouse.ledger.read(), "run_id", "left_anti")


def _row_count_diff(before: int, after: DataFrame) -> DataFrame:
    """Count the changes to a table with only inserts or only deletes, without reading columns."""
    old_count = lit(before)
    new_count = count("*")
    zero = lit(0)
    inserted = greatest(new_count - old_count, zero)
    deleted = greatest(old_count - new_count, zero)
    return after.agg(
        *_count_columns(old_count, inserted, zero, deleted, new_count, lit(None))
    )


def _keyed_diff_counts(
    before: DataFrame, after: DataFrame, key: Sequence[str], listener_column: str
) -> DataFrame:
    """Count the changes to a keyed table, comparing only the columns of `before`."""
    join_key = struct(*map(expr, key)).alias("key")
    row = struct(*before.columns)
    old, new = col("old"), col("new")
    joined = before.select(join_key, row.alias("old")).join(
        after.select(join_key, row.alias("new")), "key", "full"
    )
    inserted, updated, deleted = map(count_if, (old.isNull(), old != new, new.isNull()))
    listeners_sum = coalesce(F.sum(new[listener_column]), lit(0))
    return joined.agg(
        *_count_columns(
            count(old), inserted, updated, deleted, count(new), listeners_sum
        )
    )


def _count_columns(*values: Column) -> list[Column]:
    names = (
        "rows_before",
        "inserted",
        "updated",
        "deleted",
        "rows_after",
        "listeners_sum",
    )
    return [
        value.cast("long").alias(name)
        for name, value in zip(names, values, strict=True)
    ]
