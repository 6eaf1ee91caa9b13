"""Utilities and array helpers for running numpy code on size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tagflow.functions import worker_memory
from tagflow.llm.worker_memory import limit_batches, then_release

DEFAULT_SLICE_SIZE = 2 * 1024 * 1024

map_batches = worker_memory.map_batches


def to_valid_utf8(column: str) -> Column:
    """Make a text column decodable in Python: null becomes empty, invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def to_binary(column: str) -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    return coalesce(col(column).cast("binary"), lit(b""))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite join key that distinguishes documents with null or duplicate ids."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("text_hash"))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute_fn: Callable[..., Sequence],
    output_ddl: str,
    slice_size: int = DEFAULT_SLICE_SIZE,
) -> DataFrame:
    """Add or replace the columns declared in `output_ddl`, without a shuffle.

    `compute_fn` takes one Arrow array per input and returns one array or list per output. It is
    called on slices whose first input totals at most `slice_size`, or on a single oversized row.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in slice_batches(
            map(pa.RecordBatch.from_struct_array, batches), 0, slice_size
        ):
            outputs = zip(compute_fn(*chunk.columns), fields, strict=True)
            arrays = [pa.array(column, field.type) for column, field in outputs]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return then_release(process_slices(batches))

    limit_batches(df.sparkSession)
    input_struct = struct(
        *(column.alias(f"input{i}") for i, column in enumerate(inputs))
    )
    rename_map = {temp_column_name(): name for name in schema.names}
    # Wrap the UDF in a generator so a downstream filter on an output cannot evaluate it twice.
    output_columns = inline(array(compute_udf(input_struct))).alias(*rename_map)
    return (
        df.select("*", output_columns)
        .drop(*schema.names)
        .withColumnsRenamed(rename_map)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str | int, max_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with up to `max_size` bytes or list elements in `column` (minimum one row)."""
    for batch in batches:
        size_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(size_fn(batch[column]).fill_null(0).to_numpy())
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_size, "right") - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an array of non-null strings."""
    binary_array = values.cast(pa.large_binary())
    _, offset_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a numpy array at the given element offsets into Arrow binary values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    shifts = np.repeat(starts + lengths - np.cumsum(lengths), lengths)
    return shifts + np.arange(len(shifts))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
