"""Per-tag statistics computed from the clean table."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_position,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    get,
    lit,
    log2,
    lower,
    min_by,
    posexplode,
    struct,
    transform,
    translate,
    try_divide,
    when,
)

from tagflow.config import MIN_PAIR_ARTISTS, TIERS
from tagflow.functions.measures import popularity_tier
from tagflow.functions.tags import tag_set
from tagflow.operators.skew import salted_join, top_per_group
from tagflow.sources.scratch import materialize, read_scratch_tables, write_scratch

# Characters that are ignored, along with case, when matching spelling variants of a tag.
TAG_SEPARATOR_CHARS = " -_"


def artist_tags(clean: DataFrame) -> DataFrame:
    """Explode each artist's tag array, as stored, into one row per element with a 1-based `pos`."""
    exploded = clean.select("*", posexplode("tags").alias("place", "tag"))
    pos = (col("place") + 1).alias("pos")
    return exploded.select("artist_name", pos, "tag", "listeners", "popularity_tier")


def distinct_artist_tags(clean: DataFrame) -> DataFrame:
    """Return one row per artist and distinct non-null `tag`."""
    return clean.withColumn("tag", explode(tag_set("tags")))


def artists_per_tag(clean: DataFrame) -> DataFrame:
    """Count the `artists` that have each `tag`."""
    return distinct_artist_tags(clean).groupBy("tag").agg(F.count("*").alias("artists"))


def tag_profile(clean: DataFrame) -> DataFrame:
    """Aggregate artist count, total listeners and plays, median listeners and tier counts per tag.

    The median is exact, without collecting all of a tag's artists in a single task.
    """
    listeners = col("listeners")
    artist_count = col("holders")
    frequencies = materialize(
        distinct_artist_tags(clean)
        .groupBy("tag", "listeners")
        .agg(F.count("*").alias("holders"), F.sum("playcount").alias("plays"))
    )
    tier_counts = {
        tier: when(popularity_tier(listeners) == tier, artist_count) for tier in TIERS
    }
    totals = frequencies.groupBy("tag").agg(
        F.sum(artist_count).alias("artists"),
        F.sum(listeners * artist_count).alias("total_listeners"),
        F.sum("plays").alias("total_playcount"),
        *(F.sum(tier_count).alias(tier) for tier, tier_count in tier_counts.items()),
    )
    return (
        totals.fillna(0)
        .join(_median_listeners(frequencies), "tag")
        .select(
            "tag",
            "artists",
            "total_listeners",
            "total_playcount",
            "median_listeners",
            *TIERS,
        )
    )


def _median_listeners(frequencies: DataFrame) -> DataFrame:
    """Compute each tag's median from the artist count (`holders`) per `listeners` value.

    Spark's built-in median collects a group's values in one task. Instead, a histogram of under a
    thousand logarithmic bins locates the median, and only the values in that bin are sorted.
    """
    binned = frequencies.withColumn("bin", floor(log2("listeners") * 16))

    def filter_median_rows(
        df: DataFrame, window: WindowSpec, offset: Column
    ) -> DataFrame:
        frequency = col("holders")
        count_below = col("below")
        total = col("artists")
        cumulative = df.withColumn(
            "below", offset + F.sum(frequency).over(window) - frequency
        )
        return cumulative.filter(
            (2 * count_below <= total) & (2 * (count_below + frequency) >= total)
        )

    tag_window = Window.partitionBy("tag")
    histogram = (
        binned.groupBy("tag", "bin")
        .agg(F.sum("holders").alias("holders"))
        .withColumn("artists", F.sum("holders").over(tag_window))
    )
    median_bins = filter_median_rows(histogram, tag_window.orderBy("bin"), lit(0)).drop(
        "holders"
    )
    bin_window = Window.partitionBy("tag", "bin").orderBy("listeners")
    median_rows = filter_median_rows(
        binned.join(median_bins, ["tag", "bin"]), bin_window, col("below")
    )
    return median_rows.groupBy("tag").agg(avg("listeners").alias("median_listeners"))


def top_artists_per_tag(clean: DataFrame, count: int = 100) -> DataFrame:
    """Return each tag's top artists by listeners, with their share of the tag's total listeners."""
    exploded = distinct_artist_tags(clean).select("tag", "artist_name", "listeners")
    tag_totals = exploded.groupBy("tag").agg(F.sum("listeners").alias("audience"))
    top_artists = top_per_group(
        exploded, ["tag"], [desc("listeners"), "artist_name"], count
    )
    share = (col("listeners") / col("audience")).alias("listener_share")
    return top_artists.join(tag_totals, "tag").select(
        "tag", "rank", "artist_name", "listeners", share
    )


def fold_spelling(tag: Column) -> Column:
    """Normalize a tag by lowercasing it and removing separator characters."""
    return translate(lower(tag), TAG_SEPARATOR_CHARS, "")


def tag_spelling_variants(clean: DataFrame) -> DataFrame:
    """Map each tag that has spelling variants to the variant used by the most artists."""
    # Count each artist once per variant group, at the first variant in its tag set.
    normalized = (
        clean.select(tag_set("tags").alias("tags"))
        .withColumn("folds", transform("tags", fold_spelling))
        .select("folds", posexplode("tags").alias("place", "tag"))
        .withColumn("folded", get("folds", col("place")))
    )
    is_first = array_position("folds", col("folded")) == col("place") + 1
    tags = materialize(
        normalized.filter(col("folded") != "")
        .groupBy("tag", "folded")
        .agg(F.count("*").alias("artists"), count_if(is_first).alias("firsts"))
    )
    groups = tags.groupBy("folded").agg(
        F.count("*").alias("spellings"),
        min_by("tag", struct(-col("artists"), "tag")).alias("canonical_tag"),
        F.sum("firsts").alias("group_artists"),
    )
    return salted_join(
        tags,
        groups.filter(col("spellings") > 1),
        ["folded"],
        weight="spellings",
        spread_by="tag",
    ).select("tag", "folded", "artists", "canonical_tag", "group_artists")


def frequent_tag_sets(
    clean: DataFrame,
    max_size: int = 4,
    support_divisor: int = 200,
    min_artists: int = MIN_PAIR_ARTISTS,
) -> DataFrame:
    """Find sets of 2 to `max_size` tags shared by at least `1 / support_divisor` of tagged artists.

    Itemsets grow one tag at a time, and only frequent ones are extended (Apriori). The last tag of
    a larger set must itself be frequent with the same prefix, so nearly all tags of a long list
    are pruned after the first iteration.
    """
    baskets = write_scratch(
        clean.groupBy(tag_set("tags").alias("tags"))
        .agg(F.count("*").alias("artists"), F.sum("listeners").alias("listeners"))
        .filter(array_size("tags") > 0)
        .select(
            array().cast("array<string>").alias("prefix"),
            "tags",
            "artists",
            "listeners",
        ),
        artists=coalesce(F.sum("artists"), lit(0)),
    )
    tagged_count = baskets.measured["artists"]
    artist_count = col("artist_count")
    is_frequent = (artist_count >= min_artists) & (
        artist_count * support_divisor >= tagged_count
    )

    frequent_levels = []
    projected_baskets = baskets.rows
    for size in range(1, max_size + 1):
        candidates = projected_baskets.withColumn("tag", explode("tags"))
        candidate_counts = candidates.groupBy("prefix", "tag").agg(
            F.sum("artists").alias("artist_count"),
            F.sum("listeners").alias("total_listeners"),
        )
        frequent = write_scratch(candidate_counts.filter(is_frequent))
        frequent_levels.append(frequent)
        if size == max_size or not frequent.count:
            break
        projected_baskets = _extend_prefixes(projected_baskets, frequent.rows)

    itemset = array_append("prefix", col("tag"))
    return (
        read_scratch_tables(frequent_levels)
        .filter(array_size("prefix") > 0)
        .select(
            itemset.alias("tag_set"),
            array_size(itemset).alias("set_size"),
            "artist_count",
            "total_listeners",
            try_divide(artist_count, lit(tagged_count)).alias("support"),
        )
    )


def _extend_prefixes(projected_baskets: DataFrame, frequent: DataFrame) -> DataFrame:
    """Extend a basket's prefix with each of its frequent tags, keeping the frequent tags after it.

    A prefix has at most `support_divisor` times the average basket size in frequent extensions,
    which bounds the size of the `collect_list` result.
    """
    extensions = frequent.groupBy("prefix").agg(
        collect_list("tag").alias("allowed"), F.sum("artist_count").alias("holders")
    )
    frequent_tags = F.filter("tags", lambda tag: array_contains("allowed", tag))
    pruned = (
        salted_join(
            projected_baskets,
            extensions,
            ["prefix"],
            weight="holders",
            spread_by="tags",
        )
        .groupBy("prefix", frequent_tags.alias("tags"))
        .agg(F.sum("artists").alias("artists"), F.sum("listeners").alias("listeners"))
    )
    suffix = F.slice("tags", col("place") + 2, array_size("tags"))
    return (
        materialize(pruned)
        .select("*", posexplode("tags").alias("place", "tag"))
        .select(
            array_append("prefix", col("tag")).alias("prefix"),
            suffix.alias("tags"),
            "artists",
            "listeners",
        )
        .filter(array_size("tags") > 0)
    )
