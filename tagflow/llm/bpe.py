"""Byte-level BPE tokenization for texts of any length, using tree concatenation.

Long texts are repeatedly split at the midpoint into short leaves, so no whitespace or other
delimiter is required. The leaves are encoded in parallel across tasks and their tokens are
concatenated bottom-up. Each boundary is repaired by re-encoding an expanding window around it
until the result matches the existing tokens on both sides.
"""

import json
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    octet_length,
    sha2,
    unhex,
)
from pyspark.sql.types import StructType

from tagflow.llm.batches import (
    with_arrow_columns,
    split_bytes,
    map_batches,
    to_valid_utf8,
)
from tagflow.llm.bpe_codec import Codec, require_byte_level
from tagflow.llm.bpe_merges import ID_TYPE, is_char_start

LEAF_BYTES = 16_384


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    leaf_bytes: int = LEAF_BYTES,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id and its token `ids`, packed as little-endian 32-bit integers.

    The ids exactly match the tokenizer at `tokenizer_path`, without truncation, padding or added
    special tokens; special tokens already in the text are encoded as such. Texts up to `leaf_bytes`
    form a single leaf and are not shuffled. Only plain byte-level BPE tokenizers are accepted.

    Null or empty text yields no tokens, and invalid UTF-8 is replaced with U+FFFD. Null document
    ids and duplicate rows are preserved, and empty input yields no rows. Other columns are not
    read. `tokenizer_path` is read only on the driver.
    """
    if leaf_bytes < 1:
        raise ValueError("leaf_bytes must be positive")
    get_codec = _get_codec_loader(docs.sparkSession, tokenizer_path)

    def tokenize(df: DataFrame) -> DataFrame:
        encoded_df = with_arrow_columns(
            df, [col("text")], lambda texts: [get_codec().encode(texts)], "ids binary"
        )
        return encoded_df.drop("text")

    is_long = coalesce(octet_length(text_column), lit(0)) > leaf_bytes
    columns = col(id_column).alias("id"), to_valid_utf8(text_column).cast(
        "binary"
    ).alias("text")
    short_docs_df = tokenize(docs.filter(~is_long).select(*columns))
    leaves_df = tokenize(
        _distribute_leaves(docs.filter(is_long).select(*columns), leaf_bytes)
    )
    return short_docs_df.union(_concat_leaf_ids(leaves_df, get_codec)).toDF(
        id_column, "ids"
    )


def decode_ids(
    df: DataFrame, tokenizer_path: str, ids_column: str = "ids"
) -> DataFrame:
    """Add or replace a `decoded` column with the text of the packed ids, including special tokens.

    Null or empty ids decode to an empty string. As in the tokenizer's decoder, unknown ids are
    skipped and invalid UTF-8 becomes U+FFFD. Preserves all rows and does not shuffle.
    """
    get_codec = _get_codec_loader(df.sparkSession, tokenizer_path)
    ids = coalesce(ids_column, lit(b""))
    return with_arrow_columns(
        df, [ids], lambda packed: [get_codec().decode(packed)], "decoded string"
    )


def _get_codec_loader(spark: SparkSession, tokenizer_path: str) -> Callable[[], Codec]:
    """Return a loader that builds the codec once per Python worker and caches it across tasks."""
    broadcast = _broadcast_tokenizer(
        spark.sparkContext, Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def get_codec() -> Codec:
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = Codec(broadcast.value["definition"])
        return broadcast.value["codec"]

    return get_codec


@lru_cache(maxsize=2)
def _broadcast_tokenizer(context: SparkContext, definition: str) -> Broadcast:
    """Validate and broadcast the tokenizer definition.

    Cached so that encoding and decoding share one broadcast, because a worker evicts broadcasts
    that its next task does not use.
    """
    require_byte_level(json.loads(definition))
    return context.broadcast({"definition": definition})


def _distribute_leaves(df: DataFrame, leaf_bytes: int) -> DataFrame:
    """Split long texts into leaves and shuffle them, collapsing duplicates into a `copies` count."""
    keyed_df = df.select("id", unhex(sha2("text", 256)).alias("digest"), "text")
    schema = StructType(
        [*keyed_df.schema, *StructType.fromDDL("leaf long, leaves long")]
    )
    leaves_df = map_batches(
        keyed_df, partial(_split_into_leaves, leaf_bytes=leaf_bytes), schema
    )
    return leaves_df.groupBy("id", "digest", "leaf", "leaves").agg(
        count("*").alias("copies"), first("text").alias("text")
    )


def _split_into_leaves(
    batches: Iterator[pa.RecordBatch], leaf_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, leaf_arrays, leaf_indices, leaf_counts = [], [], [], []
        for row_index, text in enumerate(batch["text"]):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            num_leaves = 1 << ((len(data) - 1) // leaf_bytes).bit_length()
            offsets = np.arange(num_leaves) * len(data) // num_leaves
            while not (is_boundary := is_char_start(data[offsets])).all():
                offsets -= ~is_boundary
            leaf_arrays.append(split_bytes(data, np.append(offsets, len(data))))
            row_indices += [row_index] * num_leaves
            leaf_indices += range(num_leaves)
            leaf_counts += [num_leaves] * num_leaves
        if row_indices:
            keys = {name: batch[name].take(row_indices) for name in ("id", "digest")}
            leaf_texts = pa.concat_arrays(leaf_arrays).cast(pa.binary())
            yield pa.record_batch(
                {
                    **keys,
                    "text": leaf_texts,
                    "leaf": leaf_indices,
                    "leaves": leaf_counts,
                }
            )


def _concat_leaf_ids(leaves_df: DataFrame, get_codec: Callable[[], Codec]) -> DataFrame:
    """Merge leaf token ids into one sequence per text. Each task merges one text at a time."""

    def merge_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left_subtrees = []
        concatenate = get_codec().concatenate
        for batch in batches:
            row_indices, merged_ids = [], []
            leaf_rows = zip(
                *(batch[name].to_pylist() for name in ("leaf", "leaves", "ids"))
            )
            for row_index, (leaf_index, num_leaves, packed) in enumerate(leaf_rows):
                ids = np.frombuffer(packed, ID_TYPE)
                node_index = leaf_index
                while node_index % 2:
                    ids = concatenate(left_subtrees.pop(), ids)
                    node_index = node_index // 2
                if leaf_index + 1 < num_leaves:
                    left_subtrees.append(ids)
                else:
                    row_indices.append(row_index)
                    merged_ids.append(ids.tobytes())
            if row_indices:
                output_batch = batch.select(["id", "copies"]).take(row_indices)
                yield output_batch.append_column(
                    "ids", pa.array(merged_ids, pa.binary())
                )

    sorted_df = leaves_df.repartition("id", "digest").sortWithinPartitions(
        "id", "digest", "leaf"
    )
    merged_df = map_batches(
        sorted_df, merge_leaves, leaves_df.select("id", "copies", "ids").schema
    )
    copies = explode(array_repeat(lit(True), col("copies").cast("int")))
    return merged_df.withColumn("copies", copies).select("id", "ids")
