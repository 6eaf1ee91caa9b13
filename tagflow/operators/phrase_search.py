"""Keyword and vector search over artist biographies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_remove,
    array_size,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    log1p,
    sort_array,
)

from tagflow.functions.text import has_text, extract_search_terms, words
from tagflow.operators.skew import ROWS_PER_SALT, HotKeys, top_per_group
from tagflow.operators.vectors.embedding import (
    Encoder,
    embeddable_bios,
    hashed_words,
    text_vectors,
)
from tagflow.operators.vectors.search import nearest
from tagflow.sources.scratch import materialize, write_scratch

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
_BM25_K1 = 1.2
_BM25_B = 0.75

_FEEDBACK_BIOS = 10
_FEEDBACK_WORDS = 5
_FEEDBACK_WEIGHT = 0.2


def bio_phrase_search(
    clean: DataFrame, requests: DataFrame, count: int = 10
) -> DataFrame:
    """Return the artists whose biographies best match each request's phrase.

    Biographies are ranked by BM25 over `extract_search_terms`, so a word matches its inflections.
    The query is then expanded, at a lower weight, with rare terms shared by the top results and
    run again (pseudo-relevance feedback). `matched_words` lists the original query words that the
    biography matches, and `related_words` lists the matching expansion terms.
    """
    tokenized = clean.filter(has_text("bio_summary")).withColumn(
        "words", extract_search_terms("bio_summary")
    )
    bios = write_scratch(
        tokenized.select("artist_name", "words"), length=avg(array_size("words"))
    )
    avg_doc_length = bios.measured["length"] or 1.0
    doc_length = array_size("words")
    postings = materialize(
        bios.rows.withColumn("word", explode(array_distinct("words"))).select(
            "word",
            "artist_name",
            (doc_length - array_size(array_remove("words", col("word")))).alias(
                "repeats"
            ),
            doc_length.alias("length"),
        )
    )
    doc_freq = F.count("*")
    term_stats = materialize(
        postings.groupBy("word").agg(
            doc_freq.alias("holders"),
            log1p((bios.count - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity"),
        )
    )
    hot_terms = HotKeys.of(term_stats, ["word"], "holders", ROWS_PER_SALT)

    def rank_bios(terms: DataFrame, top_k: int) -> DataFrame:
        """Return the top BM25 matches per request, summing in fixed point to keep ties exact."""
        doc_length = col("length")
        term_freq = col("repeats")
        length_norm = _BM25_K1 * (1 - _BM25_B + _BM25_B * doc_length / avg_doc_length)
        term_score = (
            col("weight") * term_freq * (_BM25_K1 + 1) / (term_freq + length_norm)
        )
        scored = (
            hot_terms.join(hot_terms.deal(postings, "artist_name"), terms)
            .groupBy("request_id", "artist_name")
            .agg((F.sum((term_score * 1e9).cast("bigint")) / 1e9).alias("score"))
        )
        return top_per_group(
            scored, ["request_id"], [desc("score"), "artist_name"], top_k
        )

    query_terms = materialize(
        requests.withColumn(
            "word", explode(array_distinct(extract_search_terms("phrase")))
        )
        .join(term_stats, "word")
        .select(
            "request_id",
            "word",
            col("rarity").alias("weight"),
            lit(True).alias("asked"),
        )
    )
    top_bios = materialize(
        rank_bios(query_terms, _FEEDBACK_BIOS).select("request_id", "artist_name")
    )
    candidates = (
        top_bios.join(bios.rows, "artist_name")
        .dropDuplicates(["request_id", "words"])
        .select("request_id", explode(array_distinct("words")).alias("word"))
        .groupBy("request_id", "word")
        .count()
        .filter(col("count") > 1)
        .join(query_terms, ["request_id", "word"], "left_anti")
        .join(term_stats, "word")
        .withColumn("evidence", col("count") * col("rarity"))
    )
    top_terms = top_per_group(
        candidates, ["request_id"], [desc("evidence"), "word"], _FEEDBACK_WORDS
    )
    relative_score = col("evidence") / F.max("evidence").over(
        Window.partitionBy("request_id")
    )
    expansion_terms = top_terms.select(
        "request_id",
        "word",
        (_FEEDBACK_WEIGHT * relative_score * col("rarity")).alias("weight"),
        lit(False).alias("asked"),
    )
    all_terms = materialize(query_terms.unionByName(expansion_terms))
    expansion_lists = (
        all_terms.filter("NOT asked").groupBy("request_id").agg(collect_list("word"))
    )
    matched = F.filter(
        words("phrase"),
        lambda word: arrays_overlap(extract_search_terms(word), "words"),
    )
    return (
        materialize(rank_bios(all_terms, count))
        .join(bios.rows, "artist_name")
        .join(requests.select("request_id", "phrase"), "request_id")
        .join(expansion_lists.toDF("request_id", "added"), "request_id", "left")
        .select(
            "request_id",
            "rank",
            "artist_name",
            "score",
            sort_array(array_distinct(matched)).alias("matched_words"),
            sort_array(array_intersect(coalesce("added", array()), "words")).alias(
                "related_words"
            ),
        )
    )


def bio_vector_search(
    clean: DataFrame,
    requests: DataFrame,
    encoder: Encoder = hashed_words,
    count: int = 10,
) -> DataFrame:
    """Return the biographies whose embeddings are nearest to that of each request's phrase.

    Phrases and biographies use the same encoder, which determines how well meaning is captured.
    Matches with a cosine similarity of 0 or less are dropped.
    """
    # Phrases are not artists, so use an empty name to avoid excluding any artist as a self-match.
    phrases = requests.filter(has_text("phrase")).select(
        col("request_id").cast("bigint").alias("query"), lit("").alias("name"), "phrase"
    )
    bios = embeddable_bios(clean).select(
        col("artist_name").alias("name"), "bio_summary"
    )
    queries = text_vectors(phrases, "phrase", encoder).packed()
    matches = nearest(queries, text_vectors(bios, "bio_summary", encoder), count)
    return matches.toDF("request_id", "rank", "artist_name", "score").filter(
        F.round("score", 6) > 0
    )
