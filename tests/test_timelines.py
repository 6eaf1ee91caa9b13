"""Test that the change feed uses stored timelines, avoiding a Python call per artist."""

import random

import pyarrow.parquet as pq

from tagflow.operators.history import artist_change_events
from tagflow.schemas import ARTISTS_RAW
from tagflow.streaming import activity
from tagflow.streaming.sources import stream_folder
from tests.comparison import assert_same_rows
from tests.odd_tables import make_edge_case_log
from tests.rows import to_arrow_table, table


def test_handles_late_and_duplicate_rows_without_stateful_operators(
    spark, warehouse, tmp_path
):
    log_rows = make_edge_case_log(random.Random(3), rows=300)
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    for batch_id, batch in enumerate([log_rows[::2], log_rows[1::2] + log_rows[:50]]):
        pq.write_table(
            to_arrow_table(batch, ARTISTS_RAW), source_dir / f"{batch_id}.parquet"
        )
    stream_df = stream_folder(spark, str(source_dir), ARTISTS_RAW, files_per_batch=1)
    query = activity.stream_change_events(stream_df, warehouse, lag=None)
    query.awaitTermination()
    assert [progress.stateOperators for progress in query.recentProgress] == [[], []]
    expected_df = artist_change_events(table(spark, log_rows))
    assert_same_rows(activity.events_table(warehouse).read(), expected_df)
