"""Tests that streaming state keeps rows serialized and ranks by timestamp alone unless tied."""

import json
from types import SimpleNamespace

import pandas as pd
import pytest

from tagflow.functions.compression import compress
from tagflow.sources.run_log import POSITION, RESETS
from tagflow.streaming import state

# Synthetic text that mimics the JSON envelope around a serialized row.
JSON_LIKE_TEXT = 'é}], [2, {"run_ts":9,"listeners":1}]]] "run_ts'


def to_spark_json(fields):
    return json.dumps(fields, separators=(",", ":"), ensure_ascii=False)


def row(run_ts, listeners):
    return {"run_ts": run_ts, "listeners": listeners, "bio_summary": JSON_LIKE_TEXT}


def apply_and_collect_changes(bucket, *rows):
    header = {"artist_key": JSON_LIKE_TEXT, POSITION: 1, RESETS: False}
    candidates_pdf = pd.DataFrame(
        {"offer": [to_spark_json(header | record) for record in rows]}
    )
    [changes_pdf] = state.follow_winner((0,), [candidates_pdf], bucket)
    return list(changes_pdf.dropna().itertuples(index=False, name=None))


@pytest.fixture
def bucket():
    group_state = SimpleNamespace(exists=False)
    group_state.update = lambda value: vars(group_state).update(exists=True, get=value)
    return group_state


def test_distinct_timestamps_skip_tie_breaking_and_reserialization(bucket, monkeypatch):
    monkeypatch.setattr(state, "_rank", None)
    first_json = to_spark_json(row(9, 1))
    second_json = to_spark_json(row(10, 1))
    assert apply_and_collect_changes(bucket, row(None, 7), row(9, 1), row(-3, 8)) == [
        (1, first_json)
    ]
    assert apply_and_collect_changes(bucket, row(8, 5), row(9, 1)) == []
    assert apply_and_collect_changes(bucket, row(10, 1)) == [
        (-1, first_json),
        (1, second_json),
    ]


def test_timestamp_ties_are_broken_by_value_regardless_of_json_formatting(bucket):
    initial_state = {JSON_LIKE_TEXT: json.dumps([0, [[1, row(5, 9)]]])}
    bucket.update((compress(json.dumps(initial_state).encode()),))
    assert apply_and_collect_changes(bucket, row(5, 9), row(5, 8)) == []
    changes = [
        (sign, json.loads(row_json))
        for sign, row_json in apply_and_collect_changes(bucket, row(5, 10))
    ]
    assert changes == [(-1, row(5, 9)), (1, row(5, 10))]
