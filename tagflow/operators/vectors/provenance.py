"""Verify which stored vectors an encoder produced by re-embedding their source texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    isnull,
    lit,
    sqrt,
    when,
    zip_with,
)

from tagflow.config import EMBEDDING_DIMS
from tagflow.functions.matrices import to_list_array
from tagflow.functions.worker_memory import limit_batches, then_release
from tagflow.operators.skew import ROWS_PER_SALT, HotKeys, prefilter
from tagflow.operators.vectors.embedding import (
    Encoder,
    embed_text,
    embeddable_bios,
    is_usable_vector,
)
from tagflow.operators.vectors.fingerprint import TOLERANCE, project
from tagflow.schemas import VECTOR
from tagflow.sources.scratch import materialize, write_scratch

# Possible `verdict` values for a stored vector.
REPRODUCED = "reproduced"
DIFFERENT = "different"
NO_TEXT = "no_text"
UNUSABLE = "unusable"


def vector_provenance(stored: DataFrame, log: DataFrame, encoder: Encoder) -> DataFrame:
    """Return a `verdict` per stored artist name on whether the encoder reproduces its vector.

    The source text is any logged biography with the stored hash, so stale vectors can also be
    `reproduced`. The verdict is `no_text` if none is found, and `unusable` for a null, zero or
    corrupt vector. Each distinct text is encoded once. Vectors are compared using the fingerprint
    projection and tolerance, which avoids shuffling full vectors.
    """
    limit_batches(stored.sparkSession)
    hashed = stored.fillna({"bio_hash": ""})
    hash_counts = write_scratch(hashed.groupBy("bio_hash").count())
    hashes = hash_counts.rows.select("bio_hash")
    logged_bios = prefilter(
        embeddable_bios(log), col("bio_hash"), hashes, hash_counts.count
    )
    texts = (
        logged_bios.select("bio_hash", "bio_summary")
        .distinct()
        .join(hashes, "bio_hash")
    )
    recomputed_projection = _project_vector(embed_text("bio_summary", encoder)).alias(
        "made"
    )
    recomputed = materialize(texts.select("bio_hash", recomputed_projection))

    is_usable = is_usable_vector(col("bio_embedding"))
    stored_projection = _project_vector(when(is_usable, col("bio_embedding"))).alias(
        "found"
    )
    projected = hashed.select(
        "artist_name", "bio_hash", is_usable.alias("usable"), stored_projection
    )
    hot_keys = HotKeys.of(hash_counts.rows, ["bio_hash"], "count", ROWS_PER_SALT)
    distance = _l2_norm(zip_with("found", "made", lambda x, y: x - y))
    verdict = (
        when(~col("usable"), UNUSABLE)
        .when(isnull("made"), NO_TEXT)
        .when(distance <= TOLERANCE * _l2_norm(col("made")), REPRODUCED)
        .otherwise(DIFFERENT)
    )
    joined = hot_keys.join(hot_keys.deal(projected, "artist_name"), recomputed, "left")
    return joined.select("artist_name", verdict.alias("verdict"))


def _project_vector(vector: Column) -> Column:
    """Apply the fingerprint projection to a vector column, mapping null vectors to zeros."""

    def project_batch(vectors: pa.Array) -> pa.Array:
        matrix = np.zeros((len(vectors), EMBEDDING_DIMS), np.float32)
        is_not_null = vectors.is_valid().to_numpy(zero_copy_only=False)
        matrix[is_not_null] = vectors.flatten().to_numpy().reshape(-1, EMBEDDING_DIMS)
        return to_list_array(project(matrix).astype(np.float32))

    @arrow_udf(VECTOR)
    def project_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return then_release(map(project_batch, batches))

    return project_batches(vector)


def _l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
