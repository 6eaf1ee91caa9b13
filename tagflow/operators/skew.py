"""Skew-resistant joins, rankings and running totals."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tagflow.sources.scratch import materialize

ROWS_PER_SALT = 250_000
MAX_SALTED_KEYS = 10_000
MAX_BROADCAST_KEYS = 2_000_000


@dataclass(frozen=True)
class HotKeys:
    """Join keys with too many rows for one task, and the number of salts for each.

    The list is broadcast, so it is capped at the `MAX_SALTED_KEYS` most frequent keys. All other
    keys get a single salt, so a salted join matches a plain join regardless of the list's contents.
    """

    keys: list[str]
    salts: DataFrame

    @classmethod
    def of(
        cls, lookup: DataFrame, keys: Sequence[str], weight: str, rows_per_salt: int
    ) -> "HotKeys":
        """Find hot keys in a table with one row per key and an estimated row count in `weight`."""
        salts = (
            lookup.filter(col(weight) > rows_per_salt)
            .select(*keys, ceil(col(weight) / rows_per_salt).alias("_salts"))
            .orderBy(desc("_salts"), *keys)
            .limit(MAX_SALTED_KEYS)
        )
        return cls(list(keys), salts)

    def deal(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Assign each row one of its key's salts by hashing the `spread_by` column."""
        return self._salted(rows, lambda n_salts: pmod(xxhash64(spread_by), n_salts))

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt of its key."""
        return self._salted(
            lookup, lambda n_salts: explode(sequence(lit(0), n_salts - 1))
        )

    def join(
        self, salted_df: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join rows salted by `deal` to `lookup`. Supports inner and all left join types."""
        return salted_df.join(self.copy(lookup), [*self.keys, "_salt"], how).drop(
            "_salt"
        )

    def _salted(
        self, rows: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        joined = rows.join(broadcast(self.salts), self.keys, "left")
        return joined.withColumn("_salt", salt_fn(coalesce("_salts", lit(1)))).drop(
            "_salts"
        )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    weight: str,
    spread_by: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner or left join `rows` to a lookup table with one row per key, salting the hot keys.

    Adaptive query execution only splits skewed joins between two plain shuffles, so it cannot help
    when one side is aggregated on the join key. That aggregate can supply row counts in `weight`.
    """
    hot_keys = HotKeys.of(lookup, keys, weight, rows_per_salt)
    return hot_keys.join(hot_keys.deal(rows, spread_by), lookup, how)


def auto_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join like `salted_join`, but count `rows` per key instead of using precomputed weights."""
    hot_keys = HotKeys.of(rows.groupBy(*keys).count(), keys, "count", rows_per_salt)
    return hot_keys.join(hot_keys.deal(rows, spread_by), lookup, how)


def prefilter(
    rows: DataFrame, key: Column, keys_df: DataFrame, key_count: int
) -> DataFrame:
    """Filter `rows` to the keys in the single-column `keys_df` with a broadcast semi join.

    This only reduces shuffle input; the caller must still do an exact join. Keys are compared by
    64-bit hash, and filtering is skipped if there are more than `MAX_BROADCAST_KEYS`.
    """
    if key_count > MAX_BROADCAST_KEYS:
        return rows
    hashes = keys_df.select(xxhash64(*keys_df.columns).alias("_wanted"))
    return rows.join(broadcast(hashes), xxhash64(key) == col("_wanted"), "left_semi")


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top `count` rows of each group with a 1-based `rank`.

    Up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), Spark limits each task to `count`
    rows per group before the shuffle, so a skewed group is never shuffled in full.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= count)


def running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    bucket: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """Add the cumulative sum of `value` within each group, including the current row.

    `bucket` must be non-decreasing along `order`. Rows are sorted only within their bucket, and
    each bucket is offset by the total of the preceding buckets.
    """
    bucketed = rows.withColumn("_bucket", bucket)
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    offsets = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(F.sum(value).alias("_total"))
        .select(
            *keys,
            "_bucket",
            (F.sum("_total").over(by_bucket) - col("_total")).alias("_start"),
        )
    )
    within_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    cumulative_window = within_bucket.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        bucketed.join(offsets, [*keys, "_bucket"])
        .withColumn(name, col("_start") + F.sum(value).over(cumulative_window))
        .select(*rows.columns, name)
    )


def number_rows(
    rows: DataFrame, keys: Sequence[str], order: str, name: str
) -> DataFrame:
    """Number each group's rows from 1, using range partitions as the buckets."""
    partitioned = rows.repartitionByRange(*keys, order).withColumn(
        "_range", spark_partition_id()
    )
    numbered = running_total(
        materialize(partitioned),
        keys,
        [order],
        bucket=col("_range"),
        value=lit(1),
        name=name,
    )
    return numbered.drop("_range")
