"""Compute tag co-occurrence across artists.

An artist's tags are stored in one row, so the usual self-join and distinct count are unnecessary.
Identical tag lists are pre-aggregated, so even a list shared by a third of all artists is expanded
into pairs only once. Long lists are split into tiles to spread pair generation across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from tagflow.config import MIN_PAIR_ARTISTS
from tagflow.functions.tags import tag_set

PAIR_KEY_COLUMNS = ("tag_a", "tag_b")
PAIR_TOTAL_COLUMNS = ("artist_count", "pairings", "total_listeners")
TILE_WIDTH = 128


def generate_pairs(
    df: DataFrame,
    elements: Column,
    measures: dict[str, Column],
    by: Sequence[str] = (),
    tile_width: int = TILE_WIDTH,
) -> DataFrame:
    """Generate all pairs (`a`, `b`) from sorted arrays of distinct elements, with `a` before `b`.

    Each pair includes the `by` columns and partial sums of `measures` over the rows containing it,
    which the caller must aggregate. No row expands to more than `tile_width` squared pairs.
    """
    measure_columns = [column.alias(name) for name, column in measures.items()]
    projected = df.select(*by, *measure_columns, elements.alias("_list"))
    max_start = greatest(array_size("_list"), lit(1))

    def explode_tile_starts(min_start: Column) -> Column:
        return explode(sequence(min_start, max_start, lit(tile_width)))

    def slice_tile(start_column: str) -> Column:
        return F.slice("_list", col(start_column), tile_width)

    # A diagonal tile pairs its left slice with itself, so its right slice is null.
    tiles = (
        projected.withColumn("_row", explode_tile_starts(lit(1)))
        .withColumn("_column", explode_tile_starts(col("_row")))
        .groupBy(
            *by,
            slice_tile("_row").alias("_left"),
            when(col("_column") > col("_row"), slice_tile("_column")).alias("_right"),
        )
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    right_elements = coalesce("_right", F.slice("_left", col("_place") + 2, tile_width))
    exploded_left = tiles.select("*", posexplode("_left").alias("_place", "a"))
    return exploded_left.select(*by, "a", explode(right_elements).alias("b"), *measures)


def pair_totals(artists: DataFrame, sign: Column | None = None) -> DataFrame:
    """Compute `artist_count`, `pairings` and `total_listeners` for each tag pair.

    A tag listed twice on an artist produces two pairings, and the listeners count towards both. All
    three totals are additive, so rows with a `sign` of -1 retract their earlier contribution.
    """
    sign = lit(1) if sign is None else sign

    def with_occurrence_count(tag: Column) -> Column:
        count = array_size("tags") - array_size(array_remove("tags", tag))
        return struct(
            tag.alias("tag"), when(col("_plain"), 1).otherwise(count).alias("n")
        )

    with_tag_sets = artists.withColumn("_set", tag_set("tags")).withColumn(
        "_plain", array_size("_set") == array_size("tags")
    )
    measures = {"artists": sign, "listeners": sign * col("listeners")}
    pairs = generate_pairs(
        with_tag_sets, transform("_set", with_occurrence_count), measures
    )
    pairings = col("a.n").cast("bigint") * col("b.n")
    return pairs.groupBy(col("a.tag").alias("tag_a"), col("b.tag").alias("tag_b")).agg(
        F.sum("artists").alias("artist_count"),
        F.sum(pairings * col("artists")).alias("pairings"),
        F.sum(pairings * col("listeners")).alias("total_listeners"),
    )


def with_average(totals: DataFrame) -> DataFrame:
    """Add `avg_listeners` to the pair totals and select the columns of the pair table."""
    average = try_divide("total_listeners", "pairings").alias("avg_listeners")
    return totals.select(*PAIR_KEY_COLUMNS, "artist_count", "total_listeners", average)


def tag_co_occurrence(
    artists: DataFrame, min_artists: int = MIN_PAIR_ARTISTS
) -> DataFrame:
    """Return tag pairs shared by at least `min_artists` artists, with listener statistics."""
    return with_average(pair_totals(artists).filter(col("artist_count") >= min_artists))
