"""Window operations over time series, including series too large for a single task.

Long series are partitioned by hour. Lag and lead are computed within each hour, and only each
hour's first and last rows enter a series-wide window. A window partition therefore holds at most
one hour of a series, or two rows per hour.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    first,
    lag,
    lead,
    struct,
    when,
)

from tagflow.functions.times import HOUR, period_index

# A series is short if it has at most this many rows and at most this fraction of all rows.
MAX_SHORT_ROWS = 1_000_000
MAX_SHORT_SHARE = 0.03


@dataclass(frozen=True)
class Series:
    """Time series grouped by `keys`, with unique `time` values within each group.

    If all series are known to be `short`, a single window is used, which needs fewer shuffles.
    """

    keys: Sequence[str]
    time: str
    short: bool = False

    @classmethod
    def drawn_from(cls, source: DataFrame, keys: Sequence[str], time: str) -> "Series":
        """Create a `Series`, estimating its maximum length from the distinct times in `source`."""
        time_count, row_count = source.agg(
            approx_count_distinct(time), count("*")
        ).first()
        return cls(
            keys,
            time,
            short=time_count <= min(MAX_SHORT_ROWS, MAX_SHORT_SHARE * row_count),
        )

    def with_previous(self, df: DataFrame, *lag_cols: str) -> DataFrame:
        """Add a `previous` struct of the prior row's time and `lag_cols`, or null if none exists."""
        lagged = lag(struct(self.time, *lag_cols))
        if self.short:
            return df.withColumn("previous", lagged.over(self._window()))
        hourly_df = self._by_hour(df).withColumn(
            "_inner", lagged.over(self._window("_hour"))
        )
        previous = coalesce("_inner", lagged.over(self._window("_lane")))
        return hourly_df.select(*df.columns, previous.alias("previous"))

    def number_stretches(self, df: DataFrame, *state_cols: str) -> DataFrame:
        """Number each series' runs of consecutive rows with equal `state_cols` (gaps and islands).

        Adds a 1-based `stretch_no` and `next_time`, the time of the next row in the series.
        """

        def flag_change(window: WindowSpec) -> Column:
            return (
                ~struct(*state_cols).eqNullSafe(lag(struct(*state_cols)).over(window))
            ).cast("int")

        def number_islands(
            input_df: DataFrame, window: WindowSpec, increment: Column
        ) -> DataFrame:
            next_time = lead(self.time).over(window)
            with_increment = input_df.withColumns(
                {"_step": increment, "next_time": next_time}
            )
            return with_increment.withColumn("stretch_no", F.sum("_step").over(window))

        output_cols = [*df.columns, "stretch_no", "next_time"]
        if self.short:
            return number_islands(
                df, self._window(), flag_change(self._window())
            ).select(output_cols)

        hour_window = self._window("_hour")
        boundary_window = self._window("_lane")
        hourly_df = number_islands(
            self._by_hour(df), hour_window, flag_change(hour_window)
        ).withColumnsRenamed({"stretch_no": "_local_no", "next_time": "_local_next"})
        is_same_hour = col("_hour") == lag("_hour").over(boundary_window)
        changes_in_hour = col("_local_no") - lag("_local_no").over(boundary_window)
        increment = when(is_same_hour, changes_in_hour).otherwise(
            flag_change(boundary_window)
        )
        global_cols = {
            "stretch_no": first("stretch_no").over(hour_window) + col("_local_no") - 1,
            "next_time": coalesce("_local_next", "next_time"),
        }
        return (
            number_islands(hourly_df, boundary_window, increment)
            .withColumns(global_cols)
            .select(output_cols)
        )

    def _by_hour(self, df: DataFrame) -> DataFrame:
        """Add `_hour` and `_lane` (null for an hour's first and last rows, otherwise the hour)."""
        hour_window = self._window("_hour")
        prev_time = lag(self.time).over(hour_window)
        next_time = lead(self.time).over(hour_window)
        partition_key = when(
            prev_time.isNotNull() & next_time.isNotNull(), col("_hour")
        )
        return df.withColumn("_hour", period_index(self.time, HOUR)).withColumn(
            "_lane", partition_key
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(self.time)
