"""Conversions between Arrow columns and numpy matrices, for use inside tasks.

Vectors are passed between Spark and Python as packed binary, which is copied in bulk, whereas
arrays are converted element by element.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    """Regroup a task's batches into non-empty tables of at most `max_rows` rows."""
    pending_batches: list[pa.RecordBatch] = []
    row_count = 0
    for batch in batches:
        pending_batches.append(batch)
        row_count += batch.num_rows
        while row_count >= max_rows:
            table = pa.Table.from_batches(pending_batches)
            yield table.slice(0, max_rows)
            pending_batches = table.slice(max_rows).to_batches()
            row_count = row_count - max_rows
    if row_count:
        yield pa.Table.from_batches(pending_batches)


def pack_vectors(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into an Arrow binary value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(row_type, len(matrix), buffers).cast(pa.binary())


def unpack_vectors(vectors: Iterable, dtype: type = np.float32) -> np.ndarray:
    """Unpack one or more equal-length binary vectors into a float64 matrix."""
    if isinstance(vectors, pa.Array | pa.ChunkedArray):
        chunks = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
        views = [
            np.frombuffer(_get_data_buffer(chunk), dtype)
            for chunk in chunks
            if len(chunk)
        ]
        return np.concatenate(views, dtype=np.float64).reshape(len(vectors), -1)
    packed = list(vectors)
    values = np.frombuffer(b"".join(packed), dtype)
    return values.reshape(len(packed), -1).astype(np.float64, copy=False)


def _get_data_buffer(values: pa.Array) -> pa.Buffer:
    """Return a zero-copy slice of the data buffer covering the array's values."""
    _, offset_buffer, data = values.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(
        offset_buffer, offset_dtype, values.offset + len(values) + 1
    )
    return data[int(offsets[values.offset]) : int(offsets[-1])]


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one float32 list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float32).ravel())


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def closeness(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Score each unit vector against every centroid; the nearest centroid scores highest."""
    return unit_vectors @ centroids.T - 0.5 * np.einsum(
        "ij,ij->i", centroids, centroids
    )
