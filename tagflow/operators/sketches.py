"""Bounded-size sketches and summaries for queries over the full log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
)

from tagflow.functions.tags import parse_tags, tag_set
from tagflow.functions.times import utc_date
from tagflow.operators.cleaning import artist_key, filter_valid_observations
from tagflow.operators.cooccurrence import generate_pairs
from tagflow.operators.tag_stats import distinct_artist_tags
from tagflow.schemas import BINARY, DATE, LONG, columns
from tagflow.sources.scratch import write_scratch

DAILY_SUMMARY = columns(run_day=DATE, valid_rows=LONG, artists=BINARY)

# 2 ** 14 registers: at most 16 KiB a day, and a standard error of 0.8%.
_SKETCH_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_MAX_COMMON_TAGS = 10_000


def daily_artist_summaries(log: DataFrame) -> DataFrame:
    """Count valid rows and build a HyperLogLog sketch of their artists for each UTC day."""
    return (
        filter_valid_observations(log)
        .groupBy(utc_date("run_ts").alias("run_day"))
        .agg(
            count("*").alias("valid_rows"),
            hll_sketch_agg(artist_key(), _SKETCH_BITS).alias("artists"),
        )
    )


def approx_distinct_artists(summaries: DataFrame) -> DataFrame:
    """Estimate daily, trailing 30-day and cumulative distinct artists from the daily summaries.

    The windows process one small row per calendar day, regardless of the log's size.
    """
    by_day = Window.orderBy(unix_date("run_day"))
    windows = {
        "artists_30d": by_day.rangeBetween(-29, Window.currentRow),
        "artists_to_date": by_day.rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
    }
    return summaries.select(
        "run_day",
        "valid_rows",
        hll_sketch_estimate("artists").alias("artists_day"),
        *(
            hll_sketch_estimate(hll_union_agg("artists").over(window)).alias(name)
            for name, window in windows.items()
        ),
    )


def approx_listener_quantiles(
    clean: DataFrame, quantiles: Mapping[str, float] = _QUANTILES, accuracy: int = 1_000
) -> DataFrame:
    """Estimate listener quantiles per tag, with a relative rank error of at most 1 / `accuracy`."""
    estimates = percentile_approx("listeners", list(quantiles.values()), accuracy)
    return (
        distinct_artist_tags(clean)
        .groupBy("tag")
        .agg(count("*").alias("artists"), estimates.alias("estimates"))
        .select(
            "tag",
            "artists",
            *(
                col("estimates")[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def approx_frequent_pairs(log: DataFrame, inverse_support: int = 250) -> DataFrame:
    """Find tag pairs that occur in at least 1 / `inverse_support` of log rows, valid or not.

    Both tags of a frequent pair must be frequent themselves, and few tags can be. Pruning the rest
    before pairing (as in Apriori) leaves few enough candidate pairs to count exactly.
    """
    raw_counts = log.groupBy("tags").agg(count("*").alias("rows"))
    tag_sets = write_scratch(
        raw_counts.withColumn("tags", tag_set(parse_tags(col("tags")))),
        total=F.sum("rows"),
    )
    is_frequent = col("rows") * inverse_support >= (tag_sets.measured["total"] or 0)
    frequent_tags = (
        tag_sets.rows.select(explode("tags").alias("tag"), "rows")
        .groupBy("tag")
        .agg(F.sum("rows").alias("rows"))
        .filter(is_frequent)
    )
    tag_names = [row.tag for row in frequent_tags.take(_MAX_COMMON_TAGS + 1)]
    candidates = col("tags")
    if len(tag_names) <= _MAX_COMMON_TAGS:
        candidates = F.filter("tags", lambda tag: tag.isin(tag_names))
    return (
        generate_pairs(tag_sets.rows, candidates, {"rows": col("rows")})
        .groupBy(col("a").alias("tag_a"), col("b").alias("tag_b"))
        .agg(F.sum("rows").alias("rows"))
        .filter(is_frequent)
        .withColumnRenamed("rows", "estimated_rows")
    )
