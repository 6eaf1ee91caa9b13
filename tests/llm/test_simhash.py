"""Tests for SimHash fingerprints, Golay keys and near-duplicate groups against brute force."""

import random
import re
from itertools import combinations
from math import comb

import numpy as np
import pytest
import xxhash

from tagflow.llm.golay import decode, fuzzy_keys
from tagflow.llm.queries import near_duplicates
from tagflow.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
    build_spanning_edges,
)
from tests.llm.corpus import documents, make_df, random_text, with_conflicting_columns
from tests.rows import collect_sorted_tuples


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "ÉA b", "a b c d", "a\xa0b\x1cc\x0bd e", "x y " * 40_000],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert simhash(text.encode(), 3) % 2**64 == reference_fingerprint(text)


def test_golay_code_corrects_any_three_bit_errors():
    errors = [sum(1 << bit for bit in bits) for bits in combinations(range(23), 3)]
    assert set(decode(np.array(errors))) == {0}
    assert set(decode(np.array(errors) ^ (2**23 - 1))) == {2**12 - 1}


@pytest.mark.parametrize(
    "base", [0, -1, 0x1234_5678_9ABC_DEF1, -0x0F1E_2D3C_4B5A_6978, 7**22]
)
def test_fingerprints_within_hamming_distance_three_share_a_key(base):
    patterns = [
        bits for weight in (1, 2, 3) for bits in combinations(range(64), weight)
    ]
    errors = np.array([sum(1 << bit for bit in bits) for bits in patterns], np.uint64)
    keys, rows = fuzzy_keys(errors.view(np.int64) ^ base)
    matching_rows = rows[np.isin(keys, fuzzy_keys(np.array([base]))[0])]
    assert len(set(matching_rows)) == len(patterns)


def test_random_fingerprints_have_low_key_collision_rate():
    keys, _ = fuzzy_keys(np.random.default_rng(0).integers(-(2**63), 2**63, 200_000))
    # Half of all segments have odd parity, and 1,771 in 2,048 of those map to six codewords.
    indices_per_segment = 1 + 5 * 1_771 / 2_048 / 2
    assert len(keys) / 200_000 == pytest.approx(
        6 * indices_per_segment + indices_per_segment**3, rel=0.02
    )
    bucket_sizes = np.unique(keys, return_counts=True)[1]
    collisions = (bucket_sizes * (bucket_sizes - 1) // 2).sum()
    assert np.log2(collisions / comb(200_000, 2)) == pytest.approx(-23, abs=0.3)


@pytest.mark.parametrize(("max_distance", "block_rows"), [(3, 2048), (3, 16), (1, 16)])
def test_spanning_edges_preserve_connected_components(spark, max_distance, block_rows):
    rng = random.Random(0)
    bit_flips = (rng.sample(range(0, 63, 3), rng.randint(2, 7)) for _ in range(500))
    fingerprints = sorted(
        {-(7**22) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )
    close_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    edges_df = build_spanning_edges(
        make_df(spark, zip(fingerprints), "fingerprint long"), max_distance, block_rows
    )
    expected = reference_connected_components(fingerprints, close_pairs)
    assert 1 < len(set(expected.values())) < len(fingerprints)
    assert (
        reference_connected_components(fingerprints, collect_sorted_tuples(edges_df))
        == expected
    )


@pytest.mark.parametrize("block_rows", [2048, 2])
def test_buckets_span_batches_and_only_oversized_buckets_recompute_keys(
    spark, block_rows
):
    session = spark.newSession()
    rng = random.Random(2)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    bases = [rng.getrandbits(63) for _ in range(6)]
    fingerprints = [
        base ^ mask
        for base in bases
        for mask in (0, 1, 2, 1 | 1 << 30 | 1 << 60, 7 << 40)
    ]
    edges_df = build_spanning_edges(
        make_df(session, zip(fingerprints), "fingerprint long"), 3, block_rows
    )
    close_pairs = [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 3
    ]
    assert reference_connected_components(
        fingerprints, collect_sorted_tuples(edges_df)
    ) == reference_connected_components(fingerprints, close_pairs)
    assert ("_keyed" in edges_df._jdf.queryExecution().analyzed().toString()) == (
        block_rows == 2
    )


def test_sample_groups_match_brute_force(spark, sample_dir, sample_docs):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in collect_sorted_tuples(sample_docs, "doc_id", "text")
    }
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    components = reference_connected_components(fingerprints, close_pairs)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert sorted(collect_sorted_tuples(near_duplicates(spark, sample_dir))) == expected


def test_groups_and_deduplicates_edge_case_rows(spark):
    rng = random.Random(1)
    long_text = random_text(rng, 60_000)
    short_text = random_text(rng, 30)
    unique_text = random_text(rng, 30)
    rows = [
        (1, None),
        (2, " "),
        (3, long_text),
        (4, long_text.upper() + " more"),
        (None, long_text),
    ]
    rows += [(5, short_text), (5, short_text), (None, unique_text)]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "key fingerprint leader label rows"
    )
    expected_groups = [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 3),
        (5, 5),
        (5, 5),
        (None, 3),
        (None, None),
    ]
    assert (
        collect_sorted_tuples(near_duplicate_groups(docs_df), "doc_id", "component_id")
        == expected_groups
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        r"Join \[cast", plan
    ), "a cast join key shuffles the texts twice"
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (1, None),
        (3, long_text),
        (5, short_text),
        (None, unique_text),
    ]


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="from 0 to 3"):
        build_spanning_edges(make_df(spark, [], "fingerprint long"), 4)
