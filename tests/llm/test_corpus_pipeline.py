"""End-to-end tests of the four pipeline stages on a synthetic corpus with one case per stage."""

import random

import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.corpus import SYLLABLES, documents, random_text, with_conflicting_columns
from tests.rows import collect_sorted_tuples

draw = random.Random(0)
CLEAN_DOCS = [
    (n, random_text(draw, 80, lang), lang) for n, lang in enumerate([*SYLLABLES] * 8)
]
LONG, PASSAGE, BEFORE, AFTER = (
    random_text(draw, num_words) for num_words in (9_000, 60, 30, 30)
)
EDGE_CASE_DOCS = [
    (30, None, "north"),
    (31, "", None),
    (32, "12 345 !!", "north"),
    (33, LONG, None),
    (34, LONG + " thing", "north"),
    (35, CLEAN_DOCS[0][1], "north"),
    CLEAN_DOCS[1],
    (36, f"{BEFORE}:{PASSAGE}", "north"),
    (37, f"{PASSAGE};{AFTER}", "north"),
    (None, random_text(draw, 20), None),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = with_conflicting_columns(
        documents(spark, CLEAN_DOCS + EDGE_CASE_DOCS), "row score key spans kept length"
    )
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, data_dir, tmp_path):
    tables = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        stage(spark, tables[-1], data_dir).write.parquet(str(tmp_path / name))
        tables.append(spark.read.parquet(str(tmp_path / name)))
    raw, language_filtered, deduplicated, stripped, packed = tables
    assert (
        language_filtered.dtypes == deduplicated.dtypes == stripped.dtypes == raw.dtypes
    )

    assert_same_rows(
        language_filtered, raw.filter("doc_id IS NULL OR doc_id NOT IN (30, 31, 32)")
    )
    originals = language_filtered.filter("doc_id IS NULL OR doc_id NOT IN (34, 35)")
    assert_same_rows(deduplicated, originals.distinct())
    expected = dict(collect_sorted_tuples(deduplicated, "doc_id", "text")) | {
        36: f"{BEFORE}:",
        37: f";{AFTER}",
    }
    assert dict(collect_sorted_tuples(stripped, "doc_id", "text")) == expected
    assert stripped.filter("n_chars <> length(text)").isEmpty()
    assert {doc_id for (doc_id,) in collect_sorted_tuples(packed, "doc_id")} == set(
        expected
    )
    assert_same_rows(corpus_pipeline.run(spark, data_dir), packed)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
