"""Tests for the Merkle manifest against a pure-Python reference implementation."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, concat, lit, nullif, when

from tagflow.llm.merkle import (
    build_manifest,
    compare_manifests,
    compute_root_from_proof,
    hash_leaf,
)
from tagflow.llm.queries import LEAF_COLUMNS, document_manifest, verify_delivery
from tests.llm.corpus import documents, make_df, random_text, with_conflicting_columns
from tests.rows import collect_dicts, collect_sorted_tuples


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def reference_leaf_hash(*values):
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def reference_tree(nodes, fanout):
    """Return the Merkle root and the inclusion proof for each input node."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_index, proof in enumerate(proofs):
            parent, offset = divmod(leaf_index // span, fanout)
            proof.append(
                (
                    "".join(groups[parent][:offset]),
                    "".join(groups[parent][offset + 1 :]),
                )
            )
        nodes, span = [digest(*siblings) for siblings in groups], span * fanout
    return nodes[0], proofs


def reference_manifest(rows, fanout):
    """Yield each (doc_id, source, leaf, ...) row with its subroot, root and proof appended."""

    def sort_key(row):
        doc_id, source, leaf = row[:3]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id or 0,
            leaf,
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        reference_tree([row[2] for row in group], fanout) for group in source_groups
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], fanout)
    for group, (subroot, proofs), subroot_proof in zip(
        source_groups, subtrees, subroot_proofs
    ):
        for row, proof in zip(group, proofs):
            yield *row, subroot, root, proof + subroot_proof


def reference_verification(docs_df):
    rows = [
        (*row[:2], reference_leaf_hash(*row[:5]), reference_leaf_hash(*row[:4], row[5]))
        for row in collect_sorted_tuples(docs_df, *LEAF_COLUMNS, "text", "sent")
    ]
    for doc_id, _, leaf, node, subroot, root, proof in reference_manifest(rows, 16):
        for left_siblings, right_siblings in proof:
            node = digest(left_siblings, node, right_siblings)
        yield doc_id, leaf, subroot, root, digest(
            *map("".join, proof)
        ), node, node == root


def test_verification_detects_corrupted_sample_documents(sample_docs):
    # Deliberately corrupt every seventh document.
    sent_text = when(col("doc_id") % 7 == 0, concat("text", lit("!"))).otherwise(
        col("text")
    )
    docs_df = sample_docs.withColumn("sent", sent_text)
    actual = collect_sorted_tuples(verify_delivery(docs_df, "sent"))
    assert actual == sorted(reference_verification(docs_df), key=repr)
    assert all(row[-1] == bool(row[0] % 7) for row in actual)


def test_manifest_has_valid_inclusion_proof_for_each_document(
    spark, sample_dir, sample_docs
):
    manifest_df = document_manifest(spark, sample_dir).drop("source")
    computed_root = compute_root_from_proof(hash_leaf(*LEAF_COLUMNS, "text"))
    verified_df = sample_docs.join(manifest_df, "doc_id").filter(
        computed_root == col("root")
    )
    assert verified_df.count() == sample_docs.count()


@pytest.mark.parametrize(
    ("fanout", "sizes"),
    [(3, [1]), (3, [10]), (2, [1, 1]), (3, [1, 2, 3, 4, 9, 10, 28, 1, 1, 200])],
)
def test_manifest_matches_reference_and_preserves_extra_columns(spark, fanout, sizes):
    sources = [None, "", "Z", "a", "é", "￮", "\U0001f600", "+", "ab", "hot"]
    rows = [
        (i - 5, source, digest(f"{source}{i}"))
        for source, size in zip(sources, sizes)
        for i in range(size)
    ]
    random.Random(0).shuffle(rows)
    leaves_df = make_df(spark, rows, "doc_id long, source string, leaf string")
    manifest_rows = collect_dicts(
        build_manifest(
            with_conflicting_columns(leaves_df, "tree row node root proof"), fanout
        )
    )
    assert {
        row.pop(name) for row in manifest_rows for name in ("tree", "row", "node")
    } == {"extra"}
    for row in manifest_rows:
        row["proof"] = [tuple(step.values()) for step in row["proof"]]
    actual = sorted((tuple(row.values()) for row in manifest_rows), key=repr)
    assert actual == sorted(reference_manifest(rows, fanout), key=repr)


def test_verification_handles_nulls_ties_duplicates_and_long_text(spark):
    rows = [
        (None, None),
        (1, ""),
        (1, "-"),
        (2, "é", "fr", "a"),
        *[(3, "copy", None, "a")] * 40,
    ]
    rows.append((4, random_text(random.Random(0), 200_000), "en", ""))
    docs_df = with_conflicting_columns(
        documents(spark, rows), "leaf delivered verified"
    )
    docs_df = docs_df.withColumn("sent", nullif("text", lit("-")))
    assert collect_sorted_tuples(verify_delivery(docs_df, "sent")) == sorted(
        reference_verification(docs_df), key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert verify_delivery(documents(spark, []), "text").isEmpty()


def test_compare_manifests_reports_added_removed_and_changed_documents(spark):
    def make_manifest_df(rows):
        manifest_rows = reference_manifest(
            [(doc_id, source, digest(text)) for doc_id, source, text in rows], 3
        )
        schema = "doc_id long, source string, leaf string, subroot string"
        return with_conflicting_columns(
            make_df(spark, manifest_rows, schema), "id gained change"
        )

    unchanged = [(doc_id, "ab"[doc_id % 2], str(doc_id)) for doc_id in range(10, 40)]
    old_df = make_manifest_df(
        [*unchanged, (1, "a", "x"), (2, None, "x"), (3, "a", "x"), (4, "a", "x")]
    )
    new_df = make_manifest_df(
        [
            *unchanged,
            (1, "a", "y"),
            (None, "c", ""),
            (3, "c", "x"),
            *[(4, "a", "x")] * 2,
        ]
    )
    expected = [
        (1, "changed"),
        (2, "removed"),
        (3, "changed"),
        (4, "added"),
        (None, "added"),
    ]
    assert collect_sorted_tuples(compare_manifests(old_df, new_df)) == expected
    assert compare_manifests(new_df, new_df).isEmpty()
    assert (
        compare_manifests(old_df.limit(0), old_df).filter("change = 'added'").count()
        == 34
    )
