"""Artist tag prediction: a main tag from the biography, and additional tags from existing ones.

Both models hold out the same deterministic test split, so their accuracy can be computed from the
output.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_intersect,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    get,
    inline,
    isnull,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
)

from tagflow.functions.tags import empty_tags, tag_set
from tagflow.functions.text import has_text, words
from tagflow.operators.skew import salted_join, top_per_group
from tagflow.operators.tag_relations import TagOverlaps
from tagflow.operators.tag_stats import artists_per_tag
from tagflow.sources.scratch import materialize, write_scratch


def is_held_out() -> Column:
    """Return whether an artist is in the test split (3/16 of artists, selected by name hash)."""
    return substring(sha2("artist_name", 256), 1, 1).isin("0", "1", "2")


def predict_main_tag(
    clean: DataFrame, class_count: int = 20, feature_bits: int = 14
) -> DataFrame:
    """Classify each biography as one of the most frequent tags, using naive Bayes on its words.

    An artist's `main_tag` is the most frequent of these tags that it has. The model is fitted on
    the `train` split only. Words are hashed to 2 ** `feature_bits` features regardless of table size.
    """
    artists = write_scratch(clean.select("artist_name", "bio_summary", "tags"))
    top_tags = (
        artists_per_tag(artists.rows).orderBy(desc("artists"), "tag").take(class_count)
    )
    classes = [row.tag for row in top_tags]
    split = (
        when(isnull("main_tag"), "unlabelled")
        .when(is_held_out(), "test")
        .otherwise("train")
    )
    examples = (
        artists.rows.filter(has_text("bio_summary"))
        .withColumn("main_tag", get(array_intersect(_string_array(classes), "tags"), 0))
        .withColumns({"split": split, "words": words("bio_summary")})
    )
    output_cols = ("artist_name", "main_tag", "split")
    is_training = col("split") == "train"
    labels = examples.filter(is_training).select("main_tag").distinct()
    train_classes = sorted(row.main_tag for row in labels.take(class_count))
    if not train_classes:
        return examples.select(
            *output_cols, lit(None).cast("string").alias("predicted_tag")
        )

    features = HashingTF(
        inputCol="words", outputCol="features", numFeatures=2**feature_bits, binary=True
    ).transform(examples)
    label = (array_position(_string_array(train_classes), col("main_tag")) - 1).cast(
        "double"
    )
    model = NaiveBayes(smoothing=0.05).fit(
        features.filter(is_training).withColumn("label", label)
    )
    predicted = get(_string_array(train_classes), col("prediction").cast("int"))
    return model.transform(features).select(
        *output_cols, predicted.alias("predicted_tag")
    )


def suggest_missing_tags(
    clean: DataFrame, count: int = 5, min_confidence: float = 0.05
) -> DataFrame:
    """Suggest additional tags for every tagged artist, using pairwise association rules.

    A rule's confidence is the fraction of one tag's artists that also have the other tag, and a
    suggestion's score is the summed confidence of the rules that imply it. Remaining slots fall
    back to the most frequent tags. For held-out artists with three or more tags, the last tag is
    masked during training and scoring, and returned as `hidden_tag`.
    """
    is_test = is_held_out() & (array_size(tag_set("tags")) >= 3)
    hidden_tag = when(is_test, try_element_at(array_compact("tags"), lit(-1)))
    artists = write_scratch(
        clean.select(
            "artist_name", hidden_tag.alias("hidden_tag"), tag_set("tags").alias("tags")
        )
        .filter(array_size("tags") > 0)
        .withColumn("tags", array_except("tags", array("hidden_tag"))),
        longest=F.max(array_size("tags")),
    )
    overlaps = TagOverlaps.count(artists.rows, min_artists=2)

    # A tag's confidences sum to its artists' mean tag count, which bounds its number of rules.
    rules = (
        overlaps.pairs.withColumn(
            "confidence", col("artist_count") / (col("artists") + 1)
        )
        .filter(col("confidence") >= min_confidence)
        .groupBy("tag", "artists")
        .agg(collect_list(struct("other", "confidence")).alias("rules"))
    )
    exploded = artists.rows.select("artist_name", "tags", explode("tags").alias("tag"))
    # Repartition before exploding the rules, so all three aggregations by artist share one shuffle.
    scores = (
        salted_join(
            exploded,
            materialize(rules),
            ["tag"],
            weight="artists",
            spread_by="artist_name",
        )
        .repartition("artist_name")
        .select("artist_name", "tags", inline("rules"))
        .filter(~array_contains("tags", col("other")))
        .groupBy("artist_name", "other")
        .agg(F.sum((col("confidence") * 1e9).cast("bigint")).alias("score"))
    )
    rule_suggestions = (
        top_per_group(scores, ["artist_name"], [desc("score"), "other"], count)
        .groupBy("artist_name")
        .agg(
            sort_array(collect_list(struct("rank", "other")))["other"].alias("learned")
        )
    )

    frequency_order = struct((-col("artists")).alias("order"), "tag")
    fallback_size = count + (artists.measured["longest"] or 0)
    sorted_tags = sort_array(collect_list(frequency_order))["tag"]
    top_tags = (
        overlaps.sizes.orderBy(frequency_order).limit(fallback_size).agg(sorted_tags)
    )
    fallback = F.slice("commonest", 1, count + array_size("tags"))
    candidates = array_except(
        concat(coalesce("learned", empty_tags()), fallback), "tags"
    )
    return (
        artists.rows.join(rule_suggestions, "artist_name", "left")
        .withColumn("commonest", top_tags.scalar())
        .select(
            "artist_name",
            "hidden_tag",
            F.slice(candidates, 1, count).alias("suggestions"),
        )
    )


def _string_array(values: list[str]) -> Column:
    return array(*map(lit, values)).cast("array<string>")
