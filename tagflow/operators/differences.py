"""Row-level change data capture and reconciliation for the derived tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnull,
    md5,
    struct,
    to_json,
    unhex,
    when,
)

from tagflow.operators.cleaning import artist_key
from tagflow.operators.cooccurrence import PAIR_KEY_COLUMNS

SIGN_COLUMN = "sign"

# Mismatch types for a key in a stored table.
MISSING = "missing"
SURPLUS = "surplus"
REPEATED = "repeated"
OUTDATED = "outdated"

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Sum `sign` (1 for added, -1 for removed) per distinct row and drop rows that net to zero."""
    net_changes = changes.groupBy(changes.drop(SIGN_COLUMN).columns).agg(
        F.sum(SIGN_COLUMN).cast("int").alias(SIGN_COLUMN)
    )
    return net_changes.filter(col(SIGN_COLUMN) != 0)


def classify_clean_changes(net_changes: DataFrame) -> DataFrame:
    """Classify net clean-table changes as inserts, updates or deletes, with old and new values."""
    value_columns = ("artist_name", "listeners", "tags", "run_ts")
    old_and_new = net_changes.groupBy(artist_key()).agg(
        F.max(when(col(SIGN_COLUMN) < 0, struct(*value_columns))).alias("old"),
        F.max(when(col(SIGN_COLUMN) > 0, struct(*value_columns))).alias("new"),
    )
    change = _change_type("old", "new").otherwise("update").alias("change")
    diff_columns = [
        col(side)[name].alias(f"{side}_{name}")
        for name in value_columns
        for side in ("old", "new")
    ]
    return old_and_new.select("artist_key", change, *diff_columns)


def classify_pair_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return every tag pair present before or after an update, with its change type."""
    compared_columns = ("artist_count", "total_listeners")
    old = before.select(
        *PAIR_KEY_COLUMNS,
        *(col(name).alias(f"old_{name}") for name in compared_columns),
    )
    count_changed, listeners_changed = (
        col(name) != col(f"old_{name}") for name in compared_columns
    )
    change = (
        _change_type("old_artist_count", "artist_count")
        .when(count_changed | listeners_changed, "update")
        .otherwise("same")
    )
    joined = old.join(after, list(PAIR_KEY_COLUMNS), "full")
    return joined.select(
        *PAIR_KEY_COLUMNS,
        change.alias("change"),
        *joined.columns[len(PAIR_KEY_COLUMNS) :],
    )


def build_key_array(key_exprs: Sequence[str]) -> Column:
    """Combine the SQL expressions of a table's key into a string array column named `key`."""
    return array(*(F.expr(expr).cast("string") for expr in key_exprs)).alias("key")


def find_mismatched_keys(
    stored: DataFrame, expected: DataFrame, key_exprs: Sequence[str]
) -> DataFrame:
    """Return each `key` where `stored` differs from `expected`, with the mismatch type as `fault`.

    All columns are compared, but only keys and row hashes are shuffled.
    """
    row_json = to_json(struct(*expected.columns), _MICROSECOND_TIMESTAMP_OPTIONS)
    row_hash = unhex(md5(row_json))
    hashes = stored.select(
        build_key_array(key_exprs), row_hash.alias("stored")
    ).unionByName(
        expected.select(build_key_array(key_exprs), row_hash.alias("expected")),
        allowMissingColumns=True,
    )
    mismatch_type = (
        when(count("stored") == 0, MISSING)
        .when(count("expected") == 0, SURPLUS)
        .when(count("stored") > 1, REPEATED)
        .when(F.max("stored") != F.max("expected"), OUTDATED)
    )
    return hashes.groupBy("key").agg(mismatch_type.alias("fault")).dropna()


def _change_type(old_column: str, new_column: str) -> Column:
    return when(isnull(old_column), "insert").when(isnull(new_column), "delete")
