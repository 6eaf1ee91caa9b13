"""Tests for licence detection. Copyright holders and modified licence texts are fictional."""

import hashlib
import re
import textwrap
from pathlib import Path

import pytest

from tagflow.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    LICENSE_TEXTS,
    WHOLE_TEXT_DIGESTS,
    list_license_variants,
)
from tagflow.llm.licenses import EQUIVALENT_SPELLINGS, scan_licenses
from tagflow.llm.queries import document_licenses
from tests.llm.corpus import documents, make_df, with_conflicting_columns
from tests.rows import collect_sorted_tuples

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def as_comment(text, width):
    wrapped_clauses = (
        textwrap.wrap(" ".join(clause.split()), width)
        for clause in re.split(r"\n(?=\d\.)", text)
    )
    return "\n".join(f" * {line}" for clause in wrapped_clauses for line in clause)


def test_detects_every_license_regardless_of_line_wrapping(spark):
    header = "/* Copyright (c) 2031 Nobody & Co.\r\n * All rights reserved.\n"
    cases = [(name, width) for name in LICENSE_TEXTS for width in (45, 60, 77)]
    rows = enumerate(
        header + as_comment(LICENSE_TEXTS[name], width) for name, width in cases
    )
    actual = dict(
        collect_sorted_tuples(
            scan_licenses(documents(spark, rows)), "doc_id", "license"
        )
    )
    assert actual == {doc_id: name for doc_id, (name, _) in enumerate(cases)}


def test_ignores_spelling_and_bullet_variants_but_rejects_changed_wording(spark):
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    cases = {
        "MIT Licence\n© Nobody\n"
        + mit.replace("sublicense", "sub-licence").upper(): "MIT",
        mit.replace(" and ", " & ")
        .replace('"', "”")
        .replace("NONINF", "NON-INF"): "MIT",
        re.sub(r"\d\.", "-", bsd).replace("HOLDER", "OWNER"): "BSD-3-Clause",
        mit.replace("free of charge", "for a fee"): None,
        mit + " Not for export.": None,
        mit[:-40]: None,
    }
    actual = dict(
        collect_sorted_tuples(
            scan_licenses(documents(spark, enumerate(cases))), "doc_id", "license"
        )
    )
    assert actual == dict(enumerate(cases.values()))


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="this system ships no licence texts"
)
def test_detects_long_licenses_by_digest(spark):
    cases = []
    for name in dict(WHOLE_TEXT_DIGESTS):
        text = (
            SYSTEM_LICENSES / name.removesuffix(".0-only").removesuffix("-only")
        ).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        commented = textwrap.indent(text.replace("License", "Licence"), "# ").replace(
            "\n", "\r\n"
        )
        cases += [
            (name, text),
            (name, terms),
            (name, f"Copyright 2031 Nobody\n{commented}"),
        ]
    names, texts = zip(*cases)
    actual = dict(
        collect_sorted_tuples(
            scan_licenses(documents(spark, enumerate(texts))), "doc_id", "license"
        )
    )
    assert actual == dict(enumerate(names))


def test_normalization_strips_only_the_copyright_statement(spark):
    mit = " ".join(LICENSE_TEXTS["MIT"].split())
    cases = {
        f"Copyright Jane Doe\n{mit}": "MIT",
        f"Copyright (c) 2020 J. Doe Co. Ltd. and others. All rights reserved. {mit}": "MIT",
        f"Copyright 2020 Jane Doe <jane@example.org> {mit}": "MIT",
        mit.replace("copyright notice", "\nCopyright Notice"): "MIT",
        f"Copyright 2020 Jane Doe. No commercial use.\n{mit}": None,
    }
    actual = dict(
        collect_sorted_tuples(
            scan_licenses(documents(spark, enumerate(cases))), "doc_id", "license"
        )
    )
    assert actual == dict(enumerate(cases.values()))


def reference_canonical_lines(text):
    """Yield normalized lines, assuming each copyright statement has a copyright symbol or a year."""
    for line in (text or "").split("\n"):
        line = re.sub(
            r"^\W*(Copyright (\(c\)|©|\d{4})|©).*?(\. (?=[A-Z])|$)", "©", line
        )
        line = re.sub(r"^©all rights reserved", "", line.lower().replace("&", " and "))
        line = re.sub(r"^[^\w©(]*\(?(\d\d?|[a-h]|i{1,3})[.)][ \t]", "", line)
        line = " ".join(re.findall(r"[^\W_]+", line))
        for variant, canonical in EQUIVALENT_SPELLINGS.items():
            line = line.replace(variant, canonical)
        if line:
            yield line


def test_sample_licenses_match_reference_lookup(spark, sample_dir, sample_docs):
    lookup = {
        " ".join(reference_canonical_lines(text)): name
        for name, text in sorted(list_license_variants())[::-1]
    }
    expected = []
    for doc_id, text in collect_sorted_tuples(sample_docs, "doc_id", "text"):
        canonical_text = " ".join(reference_canonical_lines(text))
        notices = ",".join(
            sorted(
                {
                    lookup[line]
                    for line in reference_canonical_lines(text)
                    if line in lookup
                }
            )
        )
        digest = hashlib.sha256(canonical_text.encode()).hexdigest()
        expected.append((doc_id, digest, lookup.get(canonical_text), notices))
    assert any(row[-1] for row in expected)
    assert collect_sorted_tuples(document_licenses(spark, sample_dir)) == expected


def test_notices_match_only_full_lines_anywhere_in_long_text(spark):
    filler = "some ordinary words\n" * 50_000
    rows = [
        (1, f"Released under the MIT License.\n{filler}# licenced under CC BY-NC 4.0"),
        (2, "This was never released under the MIT License.\nALL RIGHTS RESERVED"),
    ]
    assert collect_sorted_tuples(
        scan_licenses(documents(spark, rows)).drop("digest")
    ) == [
        (1, None, ["CC-BY-NC-4.0", "MIT"]),
        (2, None, [ALL_RIGHTS_RESERVED]),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_custom_catalog_handles_nulls_duplicates_and_empty_input(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("tagflow.llm.licenses.MAX_BROADCAST_BYTES", broadcast_bytes)
    catalog_rows = [
        ("Twin", "Do as you like!"),
        ("Own", "do as you like"),
        ("Blank", None),
    ]
    catalog_df = make_df(spark, catalog_rows, "license string, text string")
    rows = [
        (1, None),
        (2, ""),
        (None, "Do as\nyou like."),
        *[(3, "do as you like")] * 2,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "id lines digest probe license found"
    )
    assert collect_sorted_tuples(scan_licenses(docs_df, catalog_df).drop("digest")) == [
        (1, None, []),
        (2, None, []),
        (3, "Own", ["Own"]),
        (None, "Own", []),
    ]
    assert scan_licenses(docs_df.limit(0), catalog_df).isEmpty()
