"""Biography embedding, and detection of missing or stale embeddings."""

import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    arrow_udf,
    col,
    greatest,
    isnull,
    lit,
    when,
)

from tagflow.config import EMBEDDING_DIMS
from tagflow.functions.matrices import to_list_array, unit_rows
from tagflow.functions.text import bio_hash, has_text
from tagflow.functions.times import instant
from tagflow.functions.worker_memory import limit_batches, then_release
from tagflow.operators.vectors.packed import VectorSource, pack_usable
from tagflow.schemas import VECTOR

# Takes a batch of texts and returns one vector for each. It is pickled and called inside tasks, so
# a large model should be loaded lazily on the first call and cached.
Encoder = Callable[[Sequence[str]], ArrayLike]

# A vector is far larger than a short text, so a byte limit on input batches is not enough.
TEXTS_PER_CALL = 1_024

_WORD = re.compile(r"\w+")


def hashed_words(texts: Sequence[str], seed: int = 0) -> np.ndarray:
    """Encode texts by signed feature hashing of distinct words (Weinberger et al., 2009).

    This default encoder needs no model and measures word overlap rather than meaning. A text with
    no words, or whose words cancel out, is hashed whole. Each `seed` gives a different encoder.
    """
    matrix = np.zeros((len(texts), EMBEDDING_DIMS), np.float32)
    distinct_words = [set(_WORD.findall(text.casefold())) for text in texts]
    hashes = map(
        zlib.crc32, map(str.encode, chain.from_iterable(distinct_words)), repeat(seed)
    )
    high_bits, buckets = np.divmod(np.fromiter(hashes, np.int64), EMBEDDING_DIMS)
    row_indices = np.repeat(
        np.arange(len(texts)), [len(words) for words in distinct_words]
    )
    np.add.at(matrix, (row_indices, buckets), np.float32(1 - 2 * (high_bits % 2)))
    for row in np.flatnonzero(~matrix.any(axis=1)):
        matrix[row, zlib.crc32(texts[row].encode(), seed) % EMBEDDING_DIMS] = 1
    return unit_rows(matrix)


def embed_text(
    text: Column | str, encoder: Encoder = hashed_words, dims: int = EMBEDDING_DIMS
) -> Column:
    """Embed a non-null text column. The job fails unless every vector has `dims` finite values."""

    @arrow_udf(VECTOR)
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return then_release(
            to_list_array(_encode_texts(texts, encoder, dims))
            for texts in _slice_batches(batches)
        )

    return embed(text)


def text_vectors(
    df: DataFrame,
    text_col: str,
    encoder: Encoder = hashed_words,
    dims: int = EMBEDDING_DIMS,
) -> VectorSource:
    """Replace `text_col` with its embedding, as in `embed_text`, excluding all-zero vectors."""

    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            yield pack_usable(batch, _encode_texts(batch["vector"], encoder, dims))

    return VectorSource(df.withColumnRenamed(text_col, "vector"), embed)


def _slice_batches(
    batches: Iterator[pa.Array | pa.RecordBatch],
) -> Iterator[pa.Array | pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), TEXTS_PER_CALL):
            yield batch.slice(start, TEXTS_PER_CALL)


def _encode_texts(texts: pa.Array, encoder: Encoder, dims: int) -> np.ndarray:
    matrix = np.asarray(encoder(texts.to_pylist()), np.float32)
    if matrix.shape != (len(texts), dims) or not np.isfinite(matrix).all():
        raise ValueError(
            f"the encoder must return {dims} finite values per text, "
            f"but returned shape {matrix.shape} for {len(texts)} texts"
        )
    return matrix


def embeddable_bios(clean: DataFrame) -> DataFrame:
    """Return the clean artists that have a biography, with its `bio_hash`."""
    return clean.filter(has_text("bio_summary")).select(
        "artist_name",
        "bio_summary",
        bio_hash("bio_summary").alias("bio_hash"),
        "run_id",
    )


def with_embedding(bios: DataFrame, encoder: Encoder = hashed_words) -> DataFrame:
    """Add the `bio_embedding` of each `bio_summary`. Long texts use smaller Arrow batches."""
    limit_batches(bios.sparkSession)
    return bios.withColumn("bio_embedding", embed_text("bio_summary", encoder))


def embed_biographies(clean: DataFrame, encoder: Encoder = hashed_words) -> DataFrame:
    """Embed every biography in the clean table."""
    embedded = with_embedding(embeddable_bios(clean), encoder)
    return embedded.select("artist_name", "bio_hash", "bio_embedding")


def missing_bios(clean: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the biographies of artists with no exact name match in the vector table."""
    return embeddable_bios(clean).join(stored, "artist_name", "left_anti")


def outdated_bios(clean: DataFrame, stored: DataFrame) -> DataFrame:
    """Return new or changed biographies. Rows stored with a null hash are treated as unchanged."""
    joined = embeddable_bios(clean).join(_stored_hashes(stored), "artist_name", "left")
    return joined.filter(isnull("is_stored") | (col("stored_hash") != col("bio_hash")))


def build_embedding_rows(
    bios: DataFrame, embedded_at: datetime, encoder: Encoder = hashed_words
) -> DataFrame:
    """Embed biographies and project them to the vector table schema."""
    return with_embedding(bios, encoder).select(
        "artist_name",
        "bio_embedding",
        "bio_hash",
        instant(embedded_at).alias("embedded_at"),
        col("run_id").alias("source_run_id"),
    )


def is_usable_vector(vector: Column, dims: int = EMBEDDING_DIMS) -> Column:
    """Check whether an array has `dims` finite values, not all zero. Never returns null."""
    # NaN sorts above infinity, and `array_contains` returns null on a miss if any element is null.
    infinity = lit(float("inf")).cast("float")
    max_abs = greatest(array_max(vector), -array_min(vector))
    is_complete = (array_size(vector) == dims) & ~array_contains(vector, infinity)
    return (is_complete & (max_abs > 0) & (max_abs < infinity)).eqNullSafe(True)


def embedding_backlog(clean: DataFrame, stored: DataFrame) -> DataFrame:
    """Report the `state` and vector usability of each artist with a biography or stored vector."""
    current = embeddable_bios(clean).select(
        "artist_name", col("bio_hash").alias("current_hash")
    )
    is_usable = is_usable_vector(col("bio_embedding")).alias("vector_usable")
    state = (
        when(isnull("is_stored"), "missing")
        .when(isnull("current_hash"), "orphan")
        .when(isnull("stored_hash"), "unhashed")
        .when(col("stored_hash") != col("current_hash"), "stale")
        .otherwise("current")
    )
    return (
        current.join(_stored_hashes(stored, is_usable), "artist_name", "full")
        .select("artist_name", state.alias("state"), "current_hash", "vector_usable")
        .fillna(False)
    )


def _stored_hashes(stored: DataFrame, *extra_cols: Column) -> DataFrame:
    return stored.select(
        "artist_name",
        col("bio_hash").alias("stored_hash"),
        lit(True).alias("is_stored"),
        *extra_cols,
    )
