"""Packed vector tables, the format used by the search and clustering operators.

Each row has a unique `name` and a binary `vector` containing its float32 values.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, lit, xxhash64

from tagflow.config import EMBEDDING_DIMS
from tagflow.functions.matrices import (
    to_list_array,
    pack_vectors,
    unit_rows,
    unpack_vectors,
)
from tagflow.functions.worker_memory import map_batches
from tagflow.schemas import VECTOR

CHUNK_ROWS = 2_048
# Validation and packing copy the values several times, so keep their batches small.
_PACK_BATCH_ROWS = 256


class VectorSource(NamedTuple):
    """A DataFrame and a batch transform that converts its `vector` column to packed vectors.

    Each Python step in a task needs its own worker process. An operator that fuses this transform
    into its own step avoids that extra process and a round trip of the vectors through Spark.
    """

    rows: DataFrame
    step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

    def join(self, labels: DataFrame) -> "VectorSource":
        """Inner join the source rows with `labels` on `name`."""
        return self._replace(rows=self.rows.join(labels, "name"))

    def packed(self) -> DataFrame:
        """Apply the transform and return a DataFrame of packed vectors."""
        schema = self.rows.withColumn("vector", lit(None).cast("binary")).schema
        return map_batches(self.rows, self.step, schema)


def usable_vectors(
    df: DataFrame,
    name_col: str = "artist_name",
    vector_col: str = "bio_embedding",
    dims: int = EMBEDDING_DIMS,
) -> DataFrame:
    """Filter to vectors with `dims` finite values, not all zero, and pack them."""
    return array_vector_source(df, name_col, vector_col, dims).packed()


def array_vector_source(
    df: DataFrame,
    name_col: str = "artist_name",
    vector_col: str = "bio_embedding",
    dims: int = EMBEDDING_DIMS,
) -> VectorSource:
    """Build the source for `usable_vectors`, deferring validation and packing of the arrays."""

    def filter_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PACK_BATCH_ROWS):
                chunk = batch.slice(start, _PACK_BATCH_ROWS)
                # Filter here: a separate Spark filter would compute a derived vector twice.
                filtered = chunk.filter(
                    pc.equal(pc.list_value_length(chunk["vector"]), dims)
                )
                values = pc.list_flatten(filtered["vector"]).to_numpy(
                    zero_copy_only=False
                )
                yield pack_usable(
                    filtered, values.astype(np.float32, copy=False).reshape(-1, dims)
                )

    return VectorSource(
        df.select(name_col, vector_col).toDF("name", "vector"), filter_and_pack
    )


def pack_usable(batch: pa.RecordBatch, matrix: np.ndarray) -> pa.RecordBatch:
    """Pack `matrix` into the batch's `vector` column, dropping non-finite and all-zero rows."""
    is_usable = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
    column_index = batch.schema.get_field_index("vector")
    labels = batch.remove_column(column_index).filter(is_usable)
    return labels.add_column(
        column_index,
        "vector",
        pack_vectors(matrix if is_usable.all() else matrix[is_usable]),
    )


def sample_vectors(vectors: DataFrame, count: int, seed: int = 0) -> np.ndarray:
    """Sample up to `count` distinct vectors by hash and scale them to unit length."""
    hashed = vectors.withColumn("lot", xxhash64("vector", lit(seed)))
    sampled_hashes = hashed.select("lot").distinct().orderBy("lot").limit(count)
    rows = (
        hashed.join(broadcast(sampled_hashes), "lot")
        .select("lot", "vector")
        .distinct()
        .collect()
    )
    return (
        unit_rows(unpack_vectors(row.vector for row in sorted(rows)))
        if rows
        else np.empty((0, 0))
    )


def unpack_vector(vector_col: str) -> Column:
    """Convert a packed vector column to an array of floats."""

    @arrow_udf(VECTOR)
    def as_list(packed: pa.Array) -> pa.Array:
        return to_list_array(unpack_vectors(packed))

    return as_list(vector_col)
