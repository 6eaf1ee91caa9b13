"""Incremental updates to the pair table from changed artists, without a full rebuild.

For pairs already in the table, deltas are added to the stored totals. Pairs below the threshold
have no stored totals and are recounted from the clean table only if they gain artists.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    struct,
    xxhash64,
)

from tagflow.config import MIN_PAIR_ARTISTS
from tagflow.operators.cooccurrence import (
    PAIR_KEY_COLUMNS,
    PAIR_TOTAL_COLUMNS,
    pair_totals,
    with_average,
)
from tagflow.operators.differences import SIGN_COLUMN
from tagflow.operators.skew import prefilter
from tagflow.sources.scratch import write_scratch

MAX_LISTED_TAGS = 10_000


def meets_pair_threshold(artists: Column) -> Column:
    """Return whether an artist count qualifies a pair for the pair table."""
    return artists >= MIN_PAIR_ARTISTS


def pair_differences(signed: DataFrame) -> DataFrame:
    """Aggregate signed clean rows into per-pair deltas, dropping pairs with no net change."""
    return pair_totals(signed, col(SIGN_COLUMN)).filter(
        greatest(*map(F.abs, PAIR_TOTAL_COLUMNS)) > 0
    )


def compute_pair_updates(
    pairs: DataFrame, signed: DataFrame, clean: DataFrame
) -> DataFrame:
    """Return updated rows for changed pairs that are already stored or now meet the threshold.

    `pairs` is the pair table before the `signed` changes; `clean` is the clean table after them.
    """
    deltas = write_scratch(pair_differences(signed))
    key = struct(*PAIR_KEY_COLUMNS)
    stored = prefilter(pairs, key, deltas.rows.select(key.alias("pair")), deltas.count)
    # The pairing count is not stored, so derive it from the total and the average.
    pairings = F.round(col("total_listeners") / col("avg_listeners")).cast("long")
    totals = struct("artist_count", pairings.alias("pairings"), "total_listeners")
    needs_recount = isnull("old") & (col("artist_count") > 0)
    joined = write_scratch(
        deltas.rows.join(
            stored.select(*PAIR_KEY_COLUMNS, totals.alias("old")),
            list(PAIR_KEY_COLUMNS),
            "left",
        ),
        rising=count_if(needs_recount),
    )
    deltas.discard()

    new_totals = (
        (col("old")[name] + col(name)).alias(name) for name in PAIR_TOTAL_COLUMNS
    )
    updates = joined.rows.filter(isnotnull("old")).select(
        *PAIR_KEY_COLUMNS, *new_totals
    )
    if joined.measured["rising"]:
        recounted = _recount_pairs(
            joined.rows.filter(needs_recount).select(*PAIR_KEY_COLUMNS), clean
        )
        updates = updates.unionByName(
            recounted.filter(meets_pair_threshold(col("artist_count")))
        )
    return with_average(updates)


def _recount_pairs(pair_keys: DataFrame, clean: DataFrame) -> DataFrame:
    """Recount the given pairs, prefiltering to their tags if there are at most `MAX_LISTED_TAGS`."""
    tag_hashes = pair_keys.select(
        explode(array(*map(xxhash64, PAIR_KEY_COLUMNS)))
    ).distinct()
    hash_literals = [
        f"{value}L" for (value,) in tag_hashes.limit(MAX_LISTED_TAGS + 1).collect()
    ]
    if len(hash_literals) <= MAX_LISTED_TAGS:
        filtered_tags = expr(
            f"filter(tags, tag -> xxhash64(tag) IN ({', '.join(hash_literals)}))"
        )
        clean = clean.withColumn("tags", filtered_tags)
    return pair_totals(clean).join(pair_keys, list(PAIR_KEY_COLUMNS), "left_semi")
