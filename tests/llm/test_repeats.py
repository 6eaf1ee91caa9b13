"""Tests for suffix sorting and exact substring deduplication against brute-force references."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagflow.llm.fragments import cut_fragments
from tagflow.llm.induced_sort import SuffixQueue, Workspace, sort_suffixes
from tagflow.llm.queries import repeated_passages
from tagflow.llm.repeats import ShardingConfig, remove_repeats, strip_repeats
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.rows import collect_sorted_tuples


def sliding_windows(data, width):
    return (data[start : start + width] for start in range(len(data) - width + 1))


def reference_repeat_removal(rows, width):
    """Yield (doc_id, duplicate spans, remaining bytes) for each row by counting every window."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(window) for _, data in texts for window in sliding_windows(data, width)
    )
    for doc_id, data in texts:
        mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data, width)):
            if counts[hash(window)] > 1:
                mask[start : start + width] = b"x" * width
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        yield doc_id, spans, bytes(
            byte for byte, masked in zip(data, mask) if not masked
        )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(1, 3), max_size=9), st.integers(1, 9)),
        max_size=5,
    ),
    st.sampled_from([1, 4, 300]),
    st.sampled_from([Workspace(), Workspace(array_bytes=8, block=3)]),
)
def test_suffix_and_lcp_arrays_match_brute_force_in_memory_and_on_disk(
    runs, max_lcp, workspace
):
    text = [symbol for pattern, count in runs for symbol in pattern * count] + [0]
    suffix_array, lcp = sort_suffixes(np.array(text), 4, max_lcp, workspace)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    prefix_lengths = (
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in pairwise(suffix_array)
    )
    assert lcp.tolist() == [0, *(min(length, max_lcp) for length in prefix_lengths)]


def test_induced_sort_uses_symbols_buffered_in_tuples(monkeypatch):
    original_drain = SuffixQueue._drain

    def drain_with_zeroed_text(queue, kind):
        original_text = queue.text
        if len(original_text) == len(text):
            queue.text = np.zeros_like(original_text)
        original_drain(queue, kind)
        queue.text = original_text

    # Put a seed (LMS) suffix at every fourth position so no tuple exhausts its buffered symbols.
    lms_blocks = np.random.default_rng(0).integers(
        [1, 4, 7, 4], [4, 7, 10, 7], (300, 4)
    )
    text = [*lms_blocks.ravel().tolist(), 0]
    monkeypatch.setattr(SuffixQueue, "_drain", drain_with_zeroed_text)
    suffix_array, _ = sort_suffixes(np.array(text), 258, 200, Workspace())
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_external_sort_peak_memory_is_below_input_size(tmp_path):
    half = np.random.default_rng(0).integers(1, 5, 300_000, np.uint16)
    text = np.concatenate([half, half[:500], half[::-1], np.zeros(1, np.uint16)])
    tracemalloc.start()
    suffix_array, lcp = sort_suffixes(
        text, 5, 200, Workspace(4096, 2048, str(tmp_path))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < text.nbytes / 2 and not list(tmp_path.iterdir())
    data = text.astype(np.uint8).tobytes()
    assert all(
        data[a : a + 600] < data[b : b + 600]
        for a, b in pairwise(suffix_array.tolist())
    )
    assert 301 <= (lcp == 200).sum() < 320


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("ab", max_size=40).map(str.encode), min_size=1), st.integers(1, 6)
)
def test_fragments_cover_each_window_once_and_duplicates_share_an_anchor(
    texts, anchor_width
):
    batch = pa.record_batch({"key": range(len(texts)), "bytes": texts})
    fragments = [
        row
        for output_batch in cut_fragments([batch], 6, anchor_width)
        for row in output_batch.to_pylist()
    ]
    anchor_counts = Counter(row["anchor"] for row in fragments)
    anchor_by_window = {}
    window_counts = Counter()
    for row in fragments:
        for window in sliding_windows(
            texts[row["key"]][row["start"] :][: row["length"]], 6
        ):
            assert anchor_by_window.setdefault(window, row["anchor"]) == row["anchor"]
            window_counts[window] += 1
    assert window_counts == Counter(
        window for text in texts for window in sliding_windows(text, 6)
    )
    assert all(
        anchor_counts[anchor_by_window[window]] > 1
        for window, count in window_counts.items()
        if count > 1
    )


def make_edge_case_rows(width):
    rng = random.Random(width)
    shared_passage, inner_repeat, duplicate_text = (
        random_text(rng, width, "south") for _ in range(3)
    )
    at_threshold = random_text(rng, width)[:width]
    below_threshold = random_text(rng, width)[: width - 1]
    texts = [
        None,
        "",
        "short",
        "z" * width,
        "y" * (width + 1),
        "ab" * 40_000,
        f"{inner_repeat}|{inner_repeat}",
    ]
    texts += [
        f"{delimiter}{text}{delimiter}"
        for text in (at_threshold, below_threshold)
        for delimiter in "<>"
    ]
    texts += [
        at_threshold[: width // 2],
        at_threshold[width // 2 :],
        random_text(rng, 30_000) + shared_passage,
    ]
    texts += [
        random_text(rng, 20) + shared_passage + random_text(rng, 20, "east")
        for _ in range(30)
    ]
    return [
        *enumerate(texts),
        (0, random_text(rng, 99)),
        (None, duplicate_text),
        (99, duplicate_text),
        (99, duplicate_text),
    ]


@pytest.mark.parametrize(
    ("width", "sharding"),
    [
        (200, ShardingConfig()),
        (
            50,
            ShardingConfig(20_000, fragments_per_anchor=3, space=Workspace(1_000, 200)),
        ),
        (1, ShardingConfig()),
    ],
)
def test_remove_repeats_matches_brute_force(spark, width, sharding):
    rows = make_edge_case_rows(width)
    docs_df = with_conflicting_columns(
        documents(spark, rows), "key bytes ranges spans kept"
    ).repartition(3)
    actual = collect_sorted_tuples(
        remove_repeats(docs_df, width, sharding=sharding), "doc_id", "spans", "kept"
    )
    assert actual == sorted(reference_repeat_removal(rows, width), key=repr)


def test_sample_repeated_passages_match_brute_force(spark, sample_dir, sample_docs):
    expected = []
    for doc_id, spans, remaining in reference_repeat_removal(
        collect_sorted_tuples(sample_docs, "doc_id", "text"), 200
    ):
        num_removed = sum(span["end"] - span["start"] for span in spans)
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (doc_id, num_removed + len(remaining), num_removed, len(spans), digest)
        )
    assert collect_sorted_tuples(repeated_passages(spark, sample_dir)) == sorted(
        expected, key=repr
    )


def test_strip_repeats_respects_utf8_boundaries_and_drops_emptied_rows(spark):
    rows = [
        (1, "aé0123456789äb"),
        (2, "cĩ0123456789öd"),
        (3, " 0123456789"),
        (4, None),
        (5, "é"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "row spans kept")
    stripped_df = strip_repeats(docs_df, 10)
    assert stripped_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(stripped_df, "doc_id", "text", "kept") == [
        (doc_id, text, "extra")
        for doc_id, text in [(1, "ab"), (2, "cd"), (4, None), (5, "é")]
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
