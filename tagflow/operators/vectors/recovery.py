"""Recover the source biography of each stored vector, whose row contains only the text's hash."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from tagflow.operators.skew import prefilter, auto_salted_join
from tagflow.operators.vectors.embedding import embeddable_bios
from tagflow.sources.scratch import materialize, write_scratch

# Where a stored row's biography was found.
FROM_CLEAN = "clean"
FROM_LOG = "log"
LOST = "lost"


class RecoveryResult(NamedTuple):
    """Each stored name's `origin`, `bio_hash` and `source_run_id`; one text per recovered hash."""

    origins: DataFrame
    texts: DataFrame


def recover_biographies(
    stored: DataFrame, clean: DataFrame, log: DataFrame
) -> RecoveryResult:
    """Look up each stored name's current biography, falling back to a log lookup by hash.

    Any log row with a matching hash qualifies, regardless of artist name or validity. The vector
    column is never read.
    """
    current_bios = embeddable_bios(clean).withColumnRenamed("bio_hash", "current_hash")
    is_current = isnotnull("bio_summary")
    run_id = when(is_current, col("run_id")).otherwise(col("source_run_id"))
    artists = write_scratch(
        stored.join(current_bios, "artist_name", "left").select(
            "artist_name",
            "bio_summary",
            is_current.alias("is_current"),
            coalesce("current_hash", "bio_hash").alias("bio_hash"),
            run_id.alias("source_run_id"),
        )
    )
    with_hash = artists.rows.filter(isnotnull("bio_hash"))
    missing_hashes = write_scratch(
        with_hash.filter(~col("is_current")).select("bio_hash").distinct()
    )
    logged_bios = prefilter(
        embeddable_bios(log), col("bio_hash"), missing_hashes.rows, missing_hashes.count
    )
    log_texts = _distinct_texts(logged_bios).join(
        missing_hashes.rows, "bio_hash", "left_semi"
    )
    clean_texts = with_hash.filter("is_current").select(log_texts.columns)
    texts = materialize(_distinct_texts(clean_texts.union(log_texts)))

    recovered_hashes = texts.select("bio_hash", lit(True).alias("is_found"))
    joined = auto_salted_join(
        with_hash, recovered_hashes, ["bio_hash"], spread_by="artist_name", how="left"
    )
    without_hash = artists.rows.filter(isnull("bio_hash"))
    origin = when(col("is_current"), FROM_CLEAN).when(col("is_found"), FROM_LOG)
    origins = materialize(
        joined.unionByName(without_hash, allowMissingColumns=True).select(
            "artist_name",
            origin.otherwise(LOST).alias("origin"),
            "bio_hash",
            "source_run_id",
        )
    )
    artists.discard()
    missing_hashes.discard()
    return RecoveryResult(origins, texts)


def _distinct_texts(bios: DataFrame) -> DataFrame:
    return bios.select("bio_hash", "bio_summary").distinct()
