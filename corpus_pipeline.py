"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its result
is checkpointed as Parquet under `spark.checkpoint.dir`, so losing an executor does not recompute
earlier stages. Every stage accepts empty input, and the first three preserve extra columns.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tagflow.llm import queries
from tagflow.llm.language import filter_by_language_score
from tagflow.llm.repeats import strip_repeats
from tagflow.llm.simhash import drop_near_duplicates
from tagflow.session import build_session
from tagflow.sources.scratch import write_scratch


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has no majority language.

    The language model is trained on the labelled documents; a missing label does not exclude a
    document. Texts are scored without truncation, and duplicate rows are kept or dropped together.
    """
    return filter_by_language_score(docs, queries.fit_on_training_split(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Identical rows count as duplicates, as do all null and blank texts. Long texts are
    fingerprinted without truncation, and ties on id are broken by the text hash.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long substrings that still occur more than once, and recompute `n_chars`.

    Documents emptied by the removal are dropped; null and already empty texts are unchanged. Long
    texts are searched without truncation, and duplicate rows count as separate occurrences.
    """
    stripped_df = strip_repeats(docs, queries.REPEAT_BYTES)
    return stripped_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a sequence; null or empty text yields only the end token.

    Long texts are split into multiple chunks, and duplicate rows are packed separately.
    """
    return queries.build_packing_plan(docs)


PIPELINE_STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in the data directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in PIPELINE_STAGES:
        checkpoint = write_scratch(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
