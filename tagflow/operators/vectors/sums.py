"""Sum high-dimensional vectors by key.

Spark's `Summarizer.sum` needs one row per vector and key, so a vector with a thousand keys would be
copied a thousand times. Instead, each chunk is pre-aggregated map-side and the partial sums are
merged in key order, so no group has to fit in memory.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tagflow.functions.matrices import rechunk_batches, pack_vectors, unpack_vectors
from tagflow.functions.worker_memory import map_batches
from tagflow.operators.vectors.packed import CHUNK_ROWS


class Terms(NamedTuple):
    """A chunk's weighted terms: term n adds `matrix[rows[n]] * weights[n]` to key `keys[n]`."""

    matrix: np.ndarray
    rows: np.ndarray
    keys: pa.Array
    weights: np.ndarray

    @classmethod
    def one_each(cls, matrix: np.ndarray, keys: np.ndarray | pa.Array) -> "Terms":
        """Build terms that map each matrix row to a single key."""
        return cls(matrix, np.arange(len(matrix)), pa.array(keys), np.ones(len(matrix)))

    @classmethod
    def listed(
        cls,
        matrix: np.ndarray,
        keys: pa.ChunkedArray,
        weights: pa.ChunkedArray | None = None,
    ) -> "Terms":
        """Build terms that map each matrix row to a list of keys, with optional weights."""
        key_lists = keys.combine_chunks()
        row_indices = pc.list_parent_indices(key_lists).to_numpy()
        flat_weights = (
            np.ones(len(row_indices))
            if weights is None
            else pc.list_flatten(weights).to_numpy()
        )
        return cls(matrix, row_indices, pc.list_flatten(key_lists), flat_weights)


def sum_vectors(
    df: DataFrame,
    build_terms: Callable[[pa.Table], Terms],
    key_type: str = "string",
    finish: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Return the term count (`members`) and packed float64 vector sum (`total`) for each `key`.

    If given, `finish` transforms a matrix of final sums into the output values. Keys that it maps
    to all zeros are dropped.
    """
    schema = f"key {key_type}, members bigint, total binary"

    def to_batch(
        keys: pa.Array, counts: np.ndarray, totals: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [keys, counts, pack_vectors(totals)], ["key", "members", "total"]
        )

    def finalize(sums: pa.RecordBatch) -> pa.RecordBatch:
        if finish is None or not sums.num_rows:
            return sums
        values = finish(unpack_vectors(sums["total"], np.float64))
        return to_batch(sums["key"], sums["members"], values).filter(values.any(axis=1))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, 4 * CHUNK_ROWS):
            for keys, groups, totals in _sum_by_key(build_terms(chunk)):
                yield to_batch(keys, np.array([len(group) for group in groups]), totals)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover: list[pa.RecordBatch] = []
        for chunk in rechunk_batches(batches, CHUNK_ROWS - 1):
            partials = pa.Table.from_batches(carryover + chunk.to_batches())
            matrix, counts = (
                unpack_vectors(partials["total"], np.float64),
                partials["members"].to_numpy(),
            )
            terms = Terms.one_each(matrix, partials["key"].combine_chunks())
            [(keys, groups, totals)] = _sum_by_key(terms)
            sums = to_batch(
                keys, np.array([counts[group].sum() for group in groups]), totals
            )
            yield finalize(sums[:-1])
            carryover = [sums[-1:]]
        yield from map(finalize, carryover)

    partial_df = map_batches(df, compute_partial_sums, schema)
    return map_batches(
        partial_df.repartition("key").sortWithinPartitions("key"),
        merge_partial_sums,
        schema,
    )


def _sum_by_key(
    terms: Terms,
) -> Iterator[tuple[pa.Array, list[np.ndarray], np.ndarray]]:
    """Yield (keys, term indices, sums) for up to `CHUNK_ROWS` keys at a time, in first-seen order."""
    encoded = terms.keys.dictionary_encode()
    codes = encoded.indices.to_numpy()
    all_groups = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    for start in range(0, len(encoded.dictionary), CHUNK_ROWS):
        groups = all_groups[start : start + CHUNK_ROWS]
        sums = [
            terms.weights[group] @ terms.matrix[terms.rows[group]] for group in groups
        ]
        yield encoded.dictionary.slice(start, CHUNK_ROWS), groups, np.array(sums)
