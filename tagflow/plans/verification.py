"""Reconcile the derived tables against the log and repair only the mismatched rows.

Streams and incremental refreshes never read the tables they maintain, so they cannot detect
missing, duplicated or modified rows. This check treats the log as the only source of truth. It
reads as much as a full refresh, but writes only the corrections.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tagflow.operators.cleaning import artists_clean, build_clean_without_text
from tagflow.operators.cooccurrence import tag_co_occurrence
from tagflow.operators.differences import SURPLUS, find_mismatched_keys, build_key_array
from tagflow.plans.refresh import pairs_batch_name
from tagflow.plans.warehouse import CLEAN, PAIRS, Warehouse
from tagflow.sources.scratch import write_scratch
from tagflow.sources.stored import DELETED, KeyedTable
from tagflow.streaming.follower import LogFollower


class TableInUseError(RuntimeError):
    """A job tried to modify a table that an active stream is writing to."""


def verify_derived(warehouse: Warehouse, log: DataFrame) -> DataFrame:
    """Return the `table_name`, `key` and `fault` of every row that a full refresh would change.

    Rows that a stream has not applied yet count as mismatches, and a table that was never built is
    reported as missing all its rows. Access policies do not apply to this check.
    """
    expected = {
        CLEAN: artists_clean(log),
        PAIRS: tag_co_occurrence(build_clean_without_text(log)),
    }
    mismatches = []
    for name, table in warehouse.derived.items():
        table_mismatches = find_mismatched_keys(table.read(), expected[name], table.key)
        mismatches.append(table_mismatches.select(lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.union, mismatches)


def repair_derived(warehouse: Warehouse, log: DataFrame) -> dict[str, int]:
    """Repair the mismatches that `verify_derived` reports and return the count per table.

    Consistent tables are not written, so their follower can resume. After any repair the follower
    rebuilds its state, which may have caused the mismatch. Rerun this job if it is interrupted.
    """
    for name in warehouse.derived:
        if (follower := LogFollower.keeping(warehouse, name)) and follower.is_live():
            raise TableInUseError(f"stop the stream that maintains {name} first")
    clean = warehouse.clean
    repaired_artist_count = _repair_table(clean, artists_clean(log))
    # Even a correct pair table must record that it includes the repair, to avoid reapplying it.
    properties = (
        {"verified_against": clean.version()} if repaired_artist_count else None
    )
    expected_pairs = tag_co_occurrence(clean.read())
    repaired_pair_count = _repair_table(
        warehouse.pairs, expected_pairs, pairs_batch_name(clean.version()), properties
    )
    return {CLEAN: repaired_artist_count, PAIRS: repaired_pair_count}


def _repair_table(
    table: KeyedTable,
    expected: DataFrame,
    batch: str | None = None,
    properties: dict | None = None,
) -> int:
    actual = table.read()
    mismatches = write_scratch(find_mismatched_keys(actual, expected, table.key))

    def build_changes(keys: DataFrame, rows: DataFrame, deleted: bool) -> DataFrame:
        keyed_rows = rows.select(*table.schema.names, build_key_array(table.key))
        return keyed_rows.join(keys, "key", "left_semi").withColumn(
            DELETED, lit(deleted)
        )

    if mismatches.count or properties:
        deletes = build_changes(
            mismatches.rows.filter(col("fault") == SURPLUS), actual, deleted=True
        )
        changes = build_changes(mismatches.rows, expected, deleted=False).union(
            deletes.dropDuplicates(["key"])
        )
        table.merge(changes, batch, col(DELETED), properties)
    mismatches.discard()
    return mismatches.count
