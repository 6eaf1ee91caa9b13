"""Forecast listener counts per artist."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    regr_avgx,
    regr_avgy,
    regr_sxx,
    regr_sxy,
    struct,
    when,
)

from tagflow.functions.times import DAY, instant
from tagflow.operators.cleaning import filter_valid_observations
from tagflow.operators.history import build_timelines

# L2 penalty, in squared days. Shrinks the slope when observations are only hours apart.
_RIDGE_PENALTY = 1.0
# Maximum difference between a forecast and the last observation, on the natural log scale.
_MAX_LOG_CHANGE = 5.0


def forecast_listeners(
    log: DataFrame, cutoff: datetime, horizon: datetime
) -> DataFrame:
    """Fit an exponential trend for each artist with at least two observations before `cutoff`.

    The trend is a ridge regression of log listeners on time, so it needs only per-artist sums. It
    is evaluated at the artist's latest observation at or after `cutoff`, for comparison with
    `actual_listeners`, or at `horizon` if there is no such observation.
    """

    def days_since_cutoff(time_column: str) -> Column:
        return (
            col(time_column).cast("double") - cutoff.timestamp()
        ) / DAY.total_seconds()

    is_training = col("run_ts") < instant(cutoff)
    x = when(is_training, days_since_cutoff("run_ts"))
    y = F.log("listeners")
    observation = struct("run_ts", "listeners")
    trends = (
        build_timelines(filter_valid_observations(log), through="listeners")
        .groupBy("artist_key")
        .agg(
            count(x).alias("entries"),
            regr_avgx(y, x).alias("mean_day"),
            regr_avgy(y, x).alias("mean_level"),
            (regr_sxy(y, x) / (regr_sxx(y, x) + _RIDGE_PENALTY)).alias("slope"),
            F.max(when(is_training, observation))["listeners"].alias("last_listeners"),
            F.max(when(~is_training, observation)).alias("actual"),
        )
        .filter(col("entries") >= 2)
        .withColumn("target_ts", coalesce("actual.run_ts", instant(horizon)))
    )
    log_prediction = col("mean_level") + col("slope") * (
        days_since_cutoff("target_ts") - col("mean_day")
    )
    log_change = log_prediction - F.log("last_listeners")
    clipped_change = greatest(
        least(log_change, lit(_MAX_LOG_CHANGE)), lit(-_MAX_LOG_CHANGE)
    )
    return trends.select(
        "artist_key",
        "last_listeners",
        "target_ts",
        col("actual.listeners").alias("actual_listeners"),
        (col("last_listeners") * exp(clipped_change)).alias("predicted_listeners"),
    )
