"""Tests for subword sampling: distribution, determinism and round-trip decoding."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tagflow.llm.piece_lattice import SegmentationSampler, Vocabulary
from tagflow.llm.piece_sampling import decode_pieces, sample_pieces
from tagflow.llm.queries import PIECE_MODEL, sampled_segmentations, get_tokenizer_path
from tests.llm.corpus import documents, make_df, random_text, with_conflicting_columns
from tests.rows import collect_dicts, collect_sorted_tuples


@pytest.fixture(scope="module")
def model_file():
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return Vocabulary.load(model_file)


def segmentations(text, piece_to_id):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if text[:end] in piece_to_id:
            yield from (
                (piece_to_id[text[:end]], *rest)
                for rest in segmentations(text[end:], piece_to_id)
            )


@pytest.mark.parametrize("alpha", [0.0, 0.2, 1.0])
def test_sampled_frequencies_match_exact_distribution(vocabulary, alpha):
    surfaces = vocabulary.surfaces.to_pylist()
    piece_to_id = {surfaces[i]: i for i in np.flatnonzero(~vocabulary.is_fallback)}
    paths = list(segmentations(" thé on".encode(), piece_to_id))
    weights = np.array(
        [np.exp(alpha * vocabulary.log_probs[list(path)].sum()) for path in paths]
    )
    texts = pa.array(["thé on".encode()] * 40_000)
    sampled = SegmentationSampler(vocabulary, alpha).sample(texts, np.arange(40_000))
    path_counts = Counter(map(tuple, sampled.to_pylist()))
    assert len(paths) > 15 and set(path_counts) <= set(paths)
    frequencies = [path_counts[path] / 40_000 for path in paths]
    np.testing.assert_allclose(frequencies, weights / weights.sum(), atol=0.008)


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁\n\0<s>ab") | st.binary(), min_size=1))
def test_sampling_is_lossless_and_independent_of_batching(vocabulary, values):
    texts = pa.array([v if isinstance(v, bytes) else v.encode() for v in values])
    sampler = SegmentationSampler(vocabulary, 0.2)
    seeds = np.arange(len(texts))
    ids = sampler.sample(texts, seeds)
    assert vocabulary.decode(ids) == texts
    assert sampler.sample(texts[-1:], seeds[-1:]) == ids[-1:]


def test_sample_decodes_with_sentencepiece(spark, sample_dir, sample_docs, model_file):
    model = SentencePieceProcessor(model_file)
    texts = dict(collect_sorted_tuples(sample_docs, "doc_id", "text"))
    for row in collect_dicts(sampled_segmentations(spark, sample_dir)):
        assert row["lossless"] and model.decode(row["ids"]) == texts.pop(row["doc_id"])
    assert not texts


def test_sampling_is_deterministic_per_key_and_seed(spark, model_file):
    text = random_text(random.Random(0), 50)
    docs_df = documents(spark, [(1, text), (1, text), (2, text), (None, text)])
    sampled = collect_sorted_tuples(sample_pieces(docs_df, model_file), "doc_id", "ids")
    first_row, duplicate_row, other_row, null_key_row = sampled
    assert (
        first_row == duplicate_row and first_row[1] != other_row[1] != null_key_row[1]
    )
    assert (
        collect_sorted_tuples(
            sample_pieces(docs_df.repartition(3), model_file), "doc_id", "ids"
        )
        == sampled
    )
    assert (
        collect_sorted_tuples(
            sample_pieces(docs_df, model_file, seed=1), "doc_id", "ids"
        )[0]
        != first_row
    )


def test_edge_case_rows_round_trip(spark, model_file):
    texts = [
        None,
        "",
        "  ",
        "a▁b",
        "𓀀\0",
        "=" * 200_000,
        random_text(random.Random(1), 600_000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(texts)), "ids lossless"
    )
    decoded_df = decode_pieces(sample_pieces(docs_df, model_file), model_file)
    expected = [(doc_id, text or "", True) for doc_id, text in enumerate(texts)]
    assert collect_sorted_tuples(decoded_df, "doc_id", "text", "lossless") == expected
    assert sample_pieces(docs_df.limit(0), model_file).isEmpty()


def test_decoding_handles_null_special_and_invalid_ids(spark, model_file):
    invalid_byte_id = SentencePieceProcessor(model_file).piece_to_id("<0xFF>")
    id_lists = [None, [], [1, None, -5, 99_999, 2], [invalid_byte_id]]
    decoded_df = decode_pieces(
        make_df(spark, enumerate(id_lists), "n int, ids array<int>"), model_file
    )
    assert collect_sorted_tuples(decoded_df, "n", "text") == [
        (0, ""),
        (1, ""),
        (2, ""),
        (3, "\ufffd"),
    ]
