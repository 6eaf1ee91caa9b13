"""Test that tree concatenation yields the same token IDs as encoding the whole text at once."""

import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagflow.llm import bpe_codec
from tagflow.llm.bpe import LEAF_BYTES, decode_ids, encode_texts
from tagflow.llm.queries import (
    BYTE_TOKENIZER,
    PACKING_TOKENIZER,
    token_round_trips,
    get_tokenizer_path,
)
from tests.llm.corpus import documents, make_df, random_text, with_conflicting_columns
from tests.rows import collect_sorted_tuples

# Edge cases for the pre-tokenizer regex and BPE merges; each is also repeated in long runs.
TEXT_FRAGMENTS = [
    *" \n\t\xa0\x85\x1c'!=-a1é漢\U0001f600",
    "'s",
    "'re",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
]
RUNS = st.builds(
    str.__mul__,
    st.sampled_from(TEXT_FRAGMENTS),
    st.sampled_from([1, 1, 1, 1, 2, 3, 37, 300]),
)
TEXTS = st.lists(RUNS | st.text(max_size=8), max_size=80).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def codec():
    return bpe_codec.Codec(
        Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )


def reference_token_ids(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4")


@settings(deadline=None, database=None, max_examples=600)
@given(TEXTS, st.floats(0, 1), st.sampled_from([(1, 2), (4, 64), (32, 4_096)]))
def test_concatenate_matches_reference_at_arbitrary_split(
    codec, tokenizer, text, split_fraction, window_sizes
):
    split_index = round(split_fraction * len(text))
    halves = reference_token_ids(tokenizer, text[:split_index]), reference_token_ids(
        tokenizer, text[split_index:]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bpe_codec, "FIRST_WINDOW", window_sizes[0])
        patch.setattr(bpe_codec, "WIDEST_WINDOW", window_sizes[1])
        assert (
            codec.concatenate(*halves).tolist()
            == reference_token_ids(tokenizer, text).tolist()
        )


def test_concatenate_matches_reference_at_every_split(codec, tokenizer):
    text = "".join(random.Random(0).choices(TEXT_FRAGMENTS, k=500))
    expected = reference_token_ids(tokenizer, text).tolist()
    naive_mismatches = 0
    for split_index in range(len(text) + 1):
        halves = reference_token_ids(
            tokenizer, text[:split_index]
        ), reference_token_ids(tokenizer, text[split_index:])
        assert codec.concatenate(*halves).tolist() == expected
        naive_mismatches += np.concatenate(halves).tolist() != expected
    assert naive_mismatches > len(text) / 4


def test_misaligned_run_is_reencoded_in_bounded_windows(codec, tokenizer, monkeypatch):
    original_encode, window_sizes = codec._encode, []
    monkeypatch.setattr(
        codec,
        "_encode",
        lambda texts: window_sizes.append(len(texts[0])) or original_encode(texts),
    )
    concatenated = codec.concatenate(
        *(reference_token_ids(tokenizer, "a" * n) for n in (100_001, 300_000))
    )
    assert np.array_equal(concatenated, reference_token_ids(tokenizer, "a" * 400_001))
    assert sum(window_sizes) > 300_000 > 10 * max(window_sizes)


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(TEXTS, max_size=4))
def test_cached_words_match_reference_ids(codec, tokenizer, texts):
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        reference_token_ids(tokenizer, text).tobytes() for text in texts
    ]
    assert codec.decode(encoded) == texts


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decode_matches_reference_for_arbitrary_ids(codec, tokenizer, ids):
    decoded = codec.decode(pa.array([np.array(ids, "<u4").tobytes()]))
    assert decoded == [tokenizer.decode(ids, skip_special_tokens=False)]


def test_sample_digests_match_reference(spark, sample_dir, sample_docs, tokenizer):
    rows = collect_sorted_tuples(sample_docs, "doc_id", "text")
    expected = []
    assert any(len(text) > LEAF_BYTES for _, text in rows)
    for doc_id, text in rows:
        ids = reference_token_ids(tokenizer, text)
        decoded = tokenizer.decode(ids.tolist(), skip_special_tokens=False).encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(b).hexdigest() for b in (ids, decoded)))
        )
    assert collect_sorted_tuples(token_round_trips(spark, sample_dir)) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize(("leaf_bytes", "longest"), [(3, 300), (LEAF_BYTES, 300_000)])
def test_edge_case_rows_round_trip(spark, tokenizer, leaf_bytes, longest):
    rng = random.Random(0)
    path = get_tokenizer_path(BYTE_TOKENIZER)
    long_word = random_text(rng, longest // 5, "east").replace(" ", "")
    rows = [
        (1, None),
        (2, ""),
        (None, "a<|endoftext|> b"),
        (3, " " + "=" * longest),
        (3, long_word),
    ]
    rows += [
        (None, long_word),
        (4, "".join(rng.choices(TEXT_FRAGMENTS, k=longest))),
        (5, "\U0001f600"),
    ] * 2
    docs = with_conflicting_columns(documents(spark, rows), "id ids leaf digest copies")
    encoded = with_conflicting_columns(encode_texts(docs, path, leaf_bytes), "decoded")
    expected = [
        (doc_id, reference_token_ids(tokenizer, text).tobytes(), text or "")
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(decode_ids(encoded, path)) == sorted(
        expected, key=repr
    )


def test_handles_empty_input_and_null_ids_and_rejects_lossy_tokenizer(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    empty_df = documents(spark, [])
    assert decode_ids(encode_texts(empty_df, path), path).isEmpty()
    assert collect_sorted_tuples(
        decode_ids(make_df(spark, [(None,)], "ids binary"), path)
    ) == [(None, "")]
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(empty_df, get_tokenizer_path(PACKING_TOKENIZER))
