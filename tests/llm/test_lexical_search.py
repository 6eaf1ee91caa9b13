"""Ranked lexical search against a plain version that scores every pair."""

import math
import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from tagflow.llm import lexical_search
from tagflow.llm.lexical_search import rank_documents
from tagflow.llm.queries import BENCHMARK_MATCHES_SQL, benchmark_matches, read_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, make_df, random_text, with_conflicting_columns
from tests.rows import collect_sorted_tuples


def terms(text):
    return Counter(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_ranking(docs, items, k):
    counted = [(key, terms(text)) for key, text in docs if terms(text)]
    holders = Counter(term for _, counts in counted for term in counts)
    total = sum(counts.total() for _, counts in counted)

    def score(asked, counts):
        length = 25 + 75 * counts.total() * len(counted) // total
        return sum(
            math.floor(
                1000 * math.log((2 * len(counted) + 2) / (2 * holders[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + 8 * length))
            for term in asked.elements()
        )

    found = []
    for item in {key for key, _ in items}:
        asked = sum((terms(text) for key, text in set(items) if key == item), Counter())
        scored = [
            (key, value) for key, counts in counted if (value := score(asked, counts))
        ]
        scored.sort(key=lambda match: (-match[1], match[0] is not None, match[0]))
        found += [
            (item, rank, *match) for rank, match in enumerate(scored[:k], start=1)
        ]
    return sorted(found, key=repr)


def make_items_df(spark, rows):
    return make_df(spark, rows, "item_id long, text string")


def test_sample_equals_its_sql(spark, sample_dir):
    with duckdb.connect() as database:
        for name in ("documents", "benchmark"):
            database.register(name, read_table(spark, sample_dir, name).toArrow())
        expected = pa.table(database.sql(BENCHMARK_MATCHES_SQL))
    assert expected.num_rows
    assert_same_rows(benchmark_matches(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("index_bytes", "cells"), [(1_000_000, 1_000_000), (1_500, 50)]
)
def test_odd_rows_and_ties_whatever_the_blocks(spark, monkeypatch, index_bytes, cells):
    monkeypatch.setattr("tagflow.llm.lexical_search._CELLS_AT_ONCE", cells)
    draw = random.Random(0)
    docs = [(key, random_text(draw, draw.randint(1, 60))) for key in range(100, 200)]
    docs += [(key, "the same COPY") for key in range(60, 20, -1)]
    docs += [
        (None, "the same copy"),
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "É é_x\xa0y 7"),
    ] * 2
    docs.append((5, random_text(draw, 400_000) + " needle"))
    items = [(key, random_text(draw, 8)) for key in range(10, 16)]
    items += [
        (0, "Copy copy"),
        (1, None),
        (2, "..."),
        (None, "É x\xa0y"),
        (3, "needle"),
    ] * 2
    items += [(3, "same"), (4, "unheard"), (5, "é")]
    corpus = with_conflicting_columns(
        documents(spark, docs), "doc item score rank item_id"
    ).repartition(3)
    asked = with_conflicting_columns(make_items_df(spark, items), "item term doc_id")
    found = rank_documents(corpus, asked, 5, index_bytes=index_bytes)
    assert collect_sorted_tuples(found) == reference_ranking(docs, items, 5)


def test_a_term_in_nearly_every_document_scores_nothing(spark):
    docs = documents(spark, [(key, "everywhere") for key in range(600)])
    assert rank_documents(docs, make_items_df(spark, [(0, "everywhere")])).isEmpty()


def test_an_item_too_large_to_broadcast_is_scored_in_parts(spark):
    draw = random.Random(1)
    words = [f"w{number}" for number in range(60)]
    docs = [(key % 30, " ".join(draw.choices(words, k=6))) for key in range(40)]
    docs += [(None, " ".join(words)), (7, " ".join(words[::2])), (8, None)] * 2
    items = [(None, " ".join(words + words[:9])), (1, "w1 w2")]
    found = rank_documents(
        documents(spark, docs), make_items_df(spark, items), 8, index_bytes=1_500
    )
    assert collect_sorted_tuples(found) == reference_ranking(docs, items, 8)


def test_blocks_share_one_pass_for_the_statistics(spark, monkeypatch):
    passes = Counter()
    map_batches = lexical_search.map_batches

    def counting(rows, function, schema):
        passes[function.__name__] += 1
        return map_batches(rows, function, schema)

    monkeypatch.setattr(lexical_search, "map_batches", counting)
    docs = [(1, "a b"), (2, "b c c"), (3, "d")]
    items = [(key, "a b c e") for key in range(5)]
    found = rank_documents(
        documents(spark, docs), make_items_df(spark, items), index_bytes=400
    )
    assert collect_sorted_tuples(found) == reference_ranking(docs, items, 10)
    assert passes["tally"] == 1 < passes["stream"]


def test_empty_tables_and_a_term_too_large_to_broadcast(spark):
    docs = documents(spark, [(1, "a")])
    items = make_items_df(spark, [(1, "a b c")])
    assert rank_documents(documents(spark, []), items).isEmpty()
    assert rank_documents(docs, make_items_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="one term needs"):
        rank_documents(docs, make_items_df(spark, [(1, "a" * 50)]), index_bytes=50)
