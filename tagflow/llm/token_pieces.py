"""Tokenise whole documents and split them into pieces that fit a training sequence."""

import struct
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tagflow.llm.batches import (
    split_bytes,
    flatten_bytes,
    slice_batches,
    map_batches,
    lengths_to_offsets,
    ranges,
    to_valid_utf8,
)

CACHED_WORDS = 1_000_000
_CACHED_WORD_BYTES = 40
_WORDS_PER_CALL = 256
_ID_TYPE = np.dtype("<u4")
_SLICE_BYTES = 6 * 1024 * 1024

# Used to detect whether a tokenizer's IDs depend on the whitespace around a word.
_PROBE_TEXT = " It's  a\tprobe,\n\nof 12\x0bwhite\x0c\u0301spaces\r\n(ΟΔΟΣ é) "


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per piece: the document ID, zero-based `piece`, `start`, `length` and `ids`.

    Each document is encoded as its token IDs followed by `eos_id`. Only documents longer than
    `max_length` are split, into full-length pieces and a remainder. `ids` holds little-endian
    unsigned 32-bit integers.

    A null or empty text yields only `eos_id`. Null IDs and duplicate rows are processed normally,
    and other columns are not read. `tokenizer_file` is read only on the driver.
    """
    if max_length < 1:
        raise ValueError("capacity must be positive")
    # Python workers reuse broadcast values across tasks, so the word cache persists between them.
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast((definition, {}))

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            encoder = encoder or Encoder(*broadcast_state.value)
            yield _pieces(
                batch["id"], encoder.encode(batch["text"]), max_length, eos_id
            )

    texts = docs.select(col(id_column), to_valid_utf8(text_column)).toDF("id", "text")
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, piece int, start long, length long, ids binary"
    return map_batches(texts, encode_and_split, schema).withColumnRenamed(
        "id", id_column
    )


class Encoder:
    """Encodes texts as packed token IDs, caching by word if whitespace acts only as a separator."""

    def __init__(self, definition: str, word_cache: dict[bytes, bytes]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known = word_cache
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        probe = _PROBE_TEXT.encode()
        per_word = self._encode(probe.split())
        batched = self._encode_together(probe.split())
        self.by_word = (
            self._encode([probe]) == [b"".join(per_word)]
            and batched.to_pylist() == per_word
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self.by_word:
            return self._encode(texts.cast(pa.binary()).to_pylist())
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        distinct = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        data, offsets = flatten_bytes(self._look_up(distinct).take(words.indices))
        return split_bytes(
            data, offsets[lengths_to_offsets(word_lists.value_lengths().to_numpy())]
        ).to_pylist()

    def _look_up(self, words: np.ndarray) -> pa.Array:
        ids = np.fromiter(map(self.known.get, words), object, len(words))
        misses = np.flatnonzero(np.equal(ids, None))
        for start in range(0, len(misses), _WORDS_PER_CALL):
            indices = misses[start : start + _WORDS_PER_CALL]
            ids[indices] = self._encode_together(words[indices]).to_numpy(
                zero_copy_only=False
            )
        # Frequent words tend to appear first, so a full cache rejects new entries without evicting.
        cacheable = misses[
            np.fromiter(map(len, words[misses]), int) <= _CACHED_WORD_BYTES
        ]
        to_cache = cacheable[: CACHED_WORDS - len(self.known)]
        self.known.update(zip(words[to_cache], ids[to_cache]))
        return pa.array(ids, pa.large_binary())

    def _encode_together(self, words: Iterable[bytes]) -> pa.Array:
        """Encode words as a single text for speed, then split the IDs by word using token offsets."""
        text = b" ".join(words).decode()
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        word_starts = lengths_to_offsets([len(word) + 1 for word in text.split(" ")])
        first_token_indices = np.searchsorted(
            [start for start, _ in encoding.offsets], word_starts
        )
        return split_bytes(np.array(encoding.ids, _ID_TYPE), first_token_indices)

    def _encode(self, texts: Iterable[bytes]) -> list[bytes]:
        encode = self.tokenizer.encode
        encoded = (
            encode(text.decode(), add_special_tokens=False).ids for text in texts
        )
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in encoded]


def _pieces(
    keys: pa.Array, encoded: list[bytes], max_length: int, eos_id: int
) -> pa.RecordBatch:
    eos_bytes = np.array([eos_id], _ID_TYPE).tobytes()
    tokens = np.frombuffer(eos_bytes.join([*encoded, b""]), _ID_TYPE)
    doc_lengths = np.array([len(ids) // _ID_TYPE.itemsize + 1 for ids in encoded])
    piece_counts = -(-doc_lengths // max_length)
    rows = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = ranges(0, piece_counts)
    lengths = np.minimum(doc_lengths[rows] - piece_indices * max_length, max_length)
    return pa.record_batch(
        {
            "id": keys.take(rows),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": lengths,
            "ids": split_bytes(tokens, lengths_to_offsets(lengths)).cast(pa.binary()),
        }
    )
