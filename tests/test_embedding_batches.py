"""Tests that every embeddings table writer bounds the bytes of text held in Python memory."""

import pytest
from pyspark.sql.functions import repeat

from tagflow.functions.worker_memory import BATCH_BYTES
from tagflow.operators.cleaning import artists_clean
from tagflow.operators.vectors.embedding import hashed_words
from tagflow.plans.embeddings import bootstrap_embeddings, merge_embeddings
from tagflow.plans.migration import migrate_embeddings
from tagflow.plans.warehouse import Warehouse
from tests.rows import day, sighting, table


@pytest.mark.parametrize(
    "write", [bootstrap_embeddings, merge_embeddings, migrate_embeddings]
)
def test_long_biographies_are_embedded_in_bounded_batches(spark, warehouse, write):
    def memory_limited_encoder(texts):
        if sum(map(len, texts)) > 1.2 * BATCH_BYTES:
            raise MemoryError(f"{len(texts)} long texts at once")
        return hashed_words([text[:10] for text in texts])

    rows = [sighting(f"n{number}", bio_summary=f"{number:02}") for number in range(20)]
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    log_df = table(session, rows).withColumn(
        "bio_summary", repeat("bio_summary", BATCH_BYTES // 20)
    )
    reopened = Warehouse(session, warehouse.location)
    clean_df = artists_clean(log_df)
    if write is migrate_embeddings:
        bootstrap_embeddings(
            warehouse.embeddings, artists_clean(table(spark, rows)), day(0)
        )
        write(reopened, clean_df, log_df, day(1), memory_limited_encoder)
    else:
        write(reopened.embeddings, clean_df, day(1), memory_limited_encoder)
    assert reopened.embeddings.read().count() == 20
