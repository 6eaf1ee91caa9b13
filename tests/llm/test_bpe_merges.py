"""Test that vectorized BPE merges match the tokenizer's IDs without calling it for each word."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tagflow.llm.bpe_codec import Codec
from tagflow.llm.queries import BYTE_TOKENIZER, get_tokenizer_path


@pytest.fixture(scope="module")
def codec():
    return Codec(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8"))


def assert_matches_reference(codec, texts):
    reference_ids = (
        codec.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    )
    expected = [np.array(ids, "<u4").tobytes() for ids in reference_ids]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_encodes_unseen_words_without_calling_tokenizer(codec, monkeypatch):
    rng = random.Random(0)
    words = [
        "".join(rng.choices("etaoinshré1,", k=rng.randint(1, 30))) for _ in range(5_000)
    ]
    monkeypatch.setattr(codec, "_encode", None)
    assert_matches_reference(codec, [" ".join(words), "\n".join(words)])


def test_pretokenization_matches_reference_for_contractions_whitespace_and_runs(codec):
    rng = random.Random(1)
    fragments = [
        *"'''   strevmldS\n\t\xa0\x85\x1c1²!é漢\u0301\0",
        "a" * 31,
        "=" * 32,
        "<|endoftext|>",
    ]
    assert_matches_reference(
        codec, ["".join(rng.choices(fragments, k=size % 13)) for size in range(20_000)]
    )


def test_pretokenization_matches_reference_across_unicode_planes(codec):
    code_points = [*range(0x3100), *range(0xE000, 0x110000, 97)]
    assert_matches_reference(
        codec, [f"a{c}1{c}!{c} {c}{c}'s\n{c}" for c in map(chr, code_points)]
    )
