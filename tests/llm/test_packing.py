"""Tests for document tokenization, chunking and sequence packing."""

import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagflow.llm.packing import OpenBins, assemble_sequences, pack_best_fit
from tagflow.llm.queries import PACKING_TOKENIZER, packed_documents, get_tokenizer_path
from tagflow.llm.token_pieces import Encoder, token_pieces
from tests.llm.corpus import documents, make_df, random_text, with_conflicting_columns
from tests.rows import collect_dicts, collect_sorted_tuples


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "byte_bpe_50k.json"])
def encoder(request):
    return Encoder(
        Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8"), {}
    )


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_gapless_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_sorted_tuples(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@settings(deadline=None, database=None)
@given(st.integers(1, 40), st.lists(st.tuples(st.integers(1, 40), st.integers(1, 30))))
def test_places_each_chunk_in_best_fit_bin(capacity, groups):
    bins, free_space = OpenBins(capacity), {}
    for length, num_chunks in groups:
        length = min(length, capacity)
        positions = [
            (
                placement.first_bin + n // placement.per_bin,
                placement.offset + n % placement.per_bin * length,
            )
            for placement in bins.place(length, num_chunks)
            for n in range(placement.bins * placement.per_bin)
        ]
        assert len(positions) == num_chunks
        for bin_id, offset in positions:
            best_fit = min(
                (free for free in free_space.values() if free >= length),
                default=capacity,
            )
            assert free_space.get(bin_id, capacity) == best_fit == capacity - offset
            free_space[bin_id] = best_fit - length


EDGE_CASE_FRAGMENTS = [
    *" \t\n\x1c\x85\xa0'sΣİé\u03011.",
    "<|endoftext|>",
    "<|startoftext|>",
    "word",
]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join))
)
def test_cached_encoding_matches_tokenizer(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


def test_word_cache_size_is_bounded(encoder, monkeypatch):
    monkeypatch.setattr("tagflow.llm.token_pieces.CACHED_WORDS", 10)
    encoder.known.clear()
    texts = pa.array([random_text(random.Random(0), 300)])
    assert encoder.encode(texts) == encoder.encode(texts) and len(encoder.known) <= 10


def test_sample_packing_is_lossless_and_near_optimal(spark, sample_dir, sample_docs):
    chunks = list(
        reference_chunks(collect_sorted_tuples(sample_docs, "doc_id", "text"), 4096)
    )
    packed_df = packed_documents(spark, sample_dir)
    expected = sorted((*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks)
    assert (
        sorted(collect_sorted_tuples(packed_df.drop("sequence_id", "offset")))
        == expected
    )
    assert (
        count_gapless_sequences(packed_df, 4096)
        <= ceil(sum(chunk[3] for chunk in chunks) / 4096) + 1
    )


def test_assembles_sequences_from_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
        (None, "b"),
        (5, "c"),
        (5, "c"),
    ]
    rows.append((6, random_text(random.Random(0), 20_000)))
    docs_df = with_conflicting_columns(documents(spark, rows), "id ids length piece")
    chunks_df = token_pieces(docs_df, get_tokenizer_path(PACKING_TOKENIZER), 64, 1)
    assert collect_sorted_tuples(chunks_df) == sorted(
        reference_chunks(rows, 64), key=repr
    )

    packed_df = pack_best_fit(
        with_conflicting_columns(chunks_df, "offset sequence_id"), 64
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(packed_df))
    }
    assert count_gapless_sequences(packed_df, 64) == len(sequences)
    assert packed_df.count() == chunks_df.count()
    for row in collect_dicts(packed_df):
        assert sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])


def test_sequence_count_matches_sequential_best_fit_decreasing(spark):
    lengths = np.random.default_rng(0).integers(1, 4_097, 327_680)
    free_space = []
    num_bins = 0
    for length in sorted(lengths.tolist(), reverse=True):
        best_fit_index = bisect_left(free_space, length)
        num_bins += best_fit_index == len(free_space)
        if (
            remaining := (
                free_space.pop(best_fit_index)
                if best_fit_index < len(free_space)
                else 4_096
            )
            - length
        ):
            insort(free_space, remaining)
    chunks_df = spark.createDataFrame(pa.table({"length": lengths})).repartition(5)
    assert count_gapless_sequences(pack_best_fit(chunks_df, 4_096), 4_096) == num_bins


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(spark):
    empty_df = token_pieces(
        documents(spark, []), get_tokenizer_path(PACKING_TOKENIZER), 8, 1
    )
    assert pack_best_fit(empty_df, 8).isEmpty()
    for length in (None, 0, 9):
        with pytest.raises(ValueError, match="between 1 and 8"):
            pack_best_fit(make_df(spark, [(length,)], "length long"), 8)
