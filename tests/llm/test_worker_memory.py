"""Tests for Arrow batch size limits and releasing Python worker memory after a task."""

import re
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, rpad

from tagflow.llm.batches import map_batches
from tagflow.llm.worker_memory import (
    BATCH_BYTES,
    BATCH_SETTING,
    limit_batches,
    then_release,
)


def test_batches_respect_byte_limit_and_preserve_row_count(spark):
    def count_batch_rows(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [batch.num_rows]})

    row_bytes = BATCH_BYTES // 10
    text = rpad(col("id").cast("string"), row_bytes, "x")
    texts_df = spark.newSession().range(40, numPartitions=1).select(text)
    counts = [
        batch.rows
        for batch in map_batches(texts_df, count_batch_rows, "rows long").collect()
    ]
    assert sum(counts) == 40 and max(counts) <= 11


def test_limit_batches_preserves_existing_session_setting(spark):
    session = spark.newSession()
    session.conf.set(BATCH_SETTING, "1000")
    limit_batches(session)
    assert session.conf.get(BATCH_SETTING) == "1000"


@pytest.mark.skipif(
    sys.platform != "linux", reason="reads the process's size from /proc"
)
def test_releases_freed_memory_after_iterator_is_exhausted():
    def get_anon_rss_mb():
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            / 1000
        )

    live_buffers = [b"x" * (50_000 + i) for i in range(2_000)][99::100]
    rss_before_mb = get_anon_rss_mb()
    assert list(then_release(iter(live_buffers))) == live_buffers
    assert get_anon_rss_mb() < rss_before_mb - 50
