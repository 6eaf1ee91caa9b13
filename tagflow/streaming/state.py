"""Per-artist streaming state, kept in Spark's state store.

Passing a key to Python costs as much as a hundred rows, so artists are hashed into buckets that
serve as state keys. A batch looks up only its own buckets and decodes only its own artists' rows.
Keyed state has no partial aggregation, so each task first drops the rows that cannot affect the
result, which reduces skew from hot artists.
Rows are stored as JSON objects with their fields in precedence order. The first field is the event
time, which nearly always determines the ordering, so rows are kept in serialized form.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tagflow.functions.compression import compress, decompress
from tagflow.functions.json_text import prevent_inlining
from tagflow.functions.matrices import rechunk_batches
from tagflow.operators.cleaning import (
    artist_key,
    with_derived_columns,
    is_valid_observation,
    precedence_key,
    is_tagged_or_seed,
    precedence_key_type,
)
from tagflow.operators.differences import SIGN_COLUMN
from tagflow.schemas import ARTISTS_CLEAN, LONG, columns
from tagflow.sources.run_log import POSITION, RESETS

# A checkpoint is valid only for the bucket count that it was written with.
STATE_BUCKETS = 4_096

_CHUNK_ROWS = 32_768

# The first field of a row. It cannot occur inside a string value, because JSON escapes the quotes.
_ROW_START = '"run_ts":'

# A worker flushes state updates only along with output. An unchanged key therefore yields a
# placeholder row; otherwise the states of a large batch with no changes would accumulate in memory.
_NO_CHANGE = pd.DataFrame({SIGN_COLUMN: [0], "row": [None]})


class _LazyJsonRow(str):
    """A JSON-encoded row that is decoded only for comparison with another row."""

    __slots__ = ()

    def __lt__(self, other: str) -> bool:
        return _rank(json.loads(self)) < _rank(json.loads(other))


# (event time, row, log position). The maximum entry is the artist's latest record.
_Entry = tuple[float, _LazyJsonRow, int]
_ArtistState = tuple[int, list[_Entry]]


def compute_signed_changes(log: DataFrame, through: str = "source") -> DataFrame:
    """Convert a stream of log rows into a changelog of the clean table, with a `sign` column.

    A new latest record has sign 1 and the row it replaces has -1, so any sum over the table can be
    maintained without reading it. Columns are included up to `through`, as in `precedence_key`.
    For a stored log, corrections are also applied, regardless of the order their files arrive in.
    """
    if POSITION not in log.columns:
        log = log.withColumns({POSITION: lit(0), RESETS: lit(False)})
    valid_df = log.where(is_valid_observation() | col(RESETS))
    candidates_df = _select_candidates(valid_df, through, POSITION, RESETS)
    preaggregated_df = candidates_df.mapInArrow(
        partial(_keep_max_per_key, keys=("artist_key", POSITION, RESETS)),
        candidates_df.schema,
    )
    bucket = pmod(xxhash64("artist_key"), lit(STATE_BUCKETS)).alias("bucket")
    bucketed_df = preaggregated_df.select(
        bucket, _to_json(preaggregated_df.columns).alias("offer")
    )
    changes_df = bucketed_df.groupBy("bucket").applyInPandasWithState(
        follow_winner,
        f"{SIGN_COLUMN} int, row string",
        "held binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    parsed_df = (
        changes_df.dropna()
        .withColumn("row", _from_json("row", through))
        .select(SIGN_COLUMN, "row.*")
    )
    enriched_df = with_derived_columns(
        parsed_df.withColumn("run_ts", timestamp_micros("run_ts"))
    )
    output_cols = [name for name in ARTISTS_CLEAN.names if name in enriched_df.columns]
    return enriched_df.where(is_tagged_or_seed()).select(SIGN_COLUMN, *output_cols)


def follow_winner(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a key's state, and yield the old and new latest records that differ or were reset.

    Candidates are grouped by `artist_key`, falling back to the state key if that field is absent.
    """
    serialized_states = json.loads(decompress(state.get[0])) if state.exists else {}
    old_states, new_states = {}, {}
    for frame in frames:
        candidates_by_artist = defaultdict(list)
        for header, row in _parse_candidates(frame["offer"].tolist()):
            candidates_by_artist[header.get("artist_key", key[0])].append((header, row))
        for artist, candidates in candidates_by_artist.items():
            if artist not in old_states:
                initial_state = (
                    _deserialize_state(serialized_states[artist])
                    if artist in serialized_states
                    else (0, [])
                )
                old_states[artist] = new_states[artist] = initial_state
            new_states[artist] = _standing(*new_states[artist], candidates)
    changes = []
    for artist, (reset_position, retained) in new_states.items():
        if new_states[artist] == old_states[artist]:
            continue
        serialized_states[artist] = _serialize_state(reset_position, retained)
        old_reset_position, old_retained = old_states[artist]
        old_rows, new_rows = (
            [str(row) for _, row, _ in entries[:1]]
            for entries in (old_retained, retained)
        )
        if new_rows != old_rows or reset_position != old_reset_position:
            changes += zip(
                [-1] * len(old_rows) + [1] * len(new_rows), old_rows + new_rows
            )
    if new_states != old_states:
        state.update((compress(json.dumps(serialized_states).encode()),))
    yield pd.DataFrame(changes, columns=_NO_CHANGE.columns) if changes else _NO_CHANGE


def _standing(
    reset_position: int,
    retained: list[_Entry],
    candidates: list[tuple[dict, _LazyJsonRow]],
) -> _ArtistState:
    """Return an artist's state after merging in new candidates.

    The state holds the last reset position, the latest record, and any lower-precedence rows from
    later log positions, which could become the latest record after a late-arriving reset.
    """
    entries, retained = list(retained), []
    for header, row in candidates:
        reset_position = max(reset_position, header[POSITION] * header[RESETS])
        if not header[RESETS] or json.loads(row)["listeners"] is not None:
            entries.append((_get_event_time(header), row, header[POSITION]))
    for event_time, row, position in sorted(entries, reverse=True):
        if position >= reset_position and (not retained or position > retained[-1][2]):
            retained.append((event_time, row, position))
    return reset_position, retained


def _parse_candidates(candidates: list[str]) -> Iterator[tuple[dict, _LazyJsonRow]]:
    """Split each candidate into a parsed header (the fields through `run_ts`) and its JSON row."""
    headers, rows = [], []
    for candidate in candidates:
        start = candidate.index(_ROW_START)
        headers.append(candidate[: candidate.index(",", start)] + "}")
        rows.append(_LazyJsonRow("{" + candidate[start:]))
    return zip(json.loads(f"[{','.join(headers)}]"), rows)


def _serialize_state(reset_position: int, retained: list[_Entry]) -> str:
    """Serialize an artist's state to JSON as `[reset_position, [[position, row], ...]]`."""
    entries = ", ".join([f"[{position}, {row}]" for _, row, position in retained])
    return f"[{reset_position}, [{entries}]]"


def _deserialize_state(state_json: str) -> _ArtistState:
    (reset_position, retained), (_, *parts) = json.loads(state_json), state_json.split(
        _ROW_START
    )
    rows = [
        _LazyJsonRow("{" + _ROW_START + part[: part.rindex("}") + 1]) for part in parts
    ]
    return reset_position, [
        (_get_event_time(fields), row, position)
        for (position, fields), row in zip(retained, rows)
    ]


def _get_event_time(fields: dict) -> float:
    return -math.inf if fields["run_ts"] is None else fields["run_ts"]


def _select_candidates(
    rows: DataFrame, through: str, *passthrough_cols: str
) -> DataFrame:
    keyed_df = rows.select(
        artist_key(), *passthrough_cols, precedence_key(through).alias("row")
    )
    flattened_df = keyed_df.select("artist_key", *passthrough_cols, "row.*")
    return flattened_df.withColumn("run_ts", unix_micros("run_ts"))


def _to_json(names: Sequence[str]) -> Column:
    return to_json(struct(*names), {"ignoreNullFields": "false"})


def _from_json(column: str, through: str) -> Column:
    types = {field.name: field.dataType for field in precedence_key_type(through)} | {
        "run_ts": LONG
    }
    return prevent_inlining(from_json(column, columns(**types)))


def _rank(row: dict) -> list[tuple]:
    """Return a sort key that matches Spark's struct ordering, with nulls first."""
    return [(value is not None, value) for value in row.values()]


def _keep_max_per_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the maximum row per key within each chunk. `keys` must be the leading columns."""
    for chunk in rechunk_batches(batches, _CHUNK_ROWS):
        sort_order = [(name, "descending") for name in chunk.column_names]
        sorted_chunk = chunk.combine_chunks().sort_by(sort_order)
        yield from sorted_chunk.filter(
            _find_key_boundaries(sorted_chunk, keys)[:-1]
        ).to_batches()


def _find_key_boundaries(
    rows: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> np.ndarray:
    """Return a boolean mask of key changes, with one element before each row and one after the last."""
    changes = (pc.not_equal(rows[key][1:], rows[key][:-1]) for key in keys)
    return np.concatenate(
        [[True], np.any([np.asarray(flags) for flags in changes], 0), [True]]
    )
