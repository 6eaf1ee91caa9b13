"""Compare the distributed snowball crawl with hand-computed results and a sequential model."""

import random
from itertools import product
from unittest.mock import Mock

import pytest

from tagflow.operators import snowball
from tagflow.schemas import API_RESPONSES, CRAWL_RUNS
from tagflow.sources.tables import scan_table
from tests.odd_tables import make_edge_case_crawl
from tests.rows import (
    artist_page,
    chart_page,
    crawl,
    collect_dicts,
    table,
    tag_page,
    top_tags_page,
)
from tests.walk_model import reference_crawl_outcomes

PAGES = [
    top_tags_page([" Rock ", "rock", "pop"]),
    chart_page({"A": 1_000, "Tiny": 99, "a": 500}),
    tag_page("rock", ["A", "B", "Bee"]),
    tag_page("pop", ["b", "Tiny", "C", "Gone"]),
    tag_page("indie", ["D"]),
    tag_page("folk", ["E"]),
    tag_page("noise", ["F"]),
    artist_page("A", 1_000, ["rock", "indie"]),
    artist_page("B", 200, ["rock"]),
    artist_page("Bee", 200, ["rock", "folk"], name="B"),
    artist_page("Tiny", 99, ["noise"]),
    artist_page("C", 300, ["pop", "jazz"]),
    artist_page("D", 400, []),
    artist_page("E", 500, ["folk"]),
    artist_page("F", 500, []),
]


def collect_crawl_outcomes(crawls_df, responses_df):
    """Return each crawl's ordered (artist, discovery tag) rows and queued artist and tag counts."""
    result = snowball.snowball(crawls_df, responses_df)
    discovered_by_run = {row["run_id"]: [] for row in collect_dicts(crawls_df)}
    for row in sorted(collect_dicts(result.discovered), key=lambda row: row["seq"]):
        discovered_by_run[row["run_id"]].append(
            (row["artist_name"], row["discovery_tag"])
        )
        assert row["seq"] == len(discovered_by_run[row["run_id"]])
    return {
        row["run_id"]: (
            discovered_by_run[row["run_id"]],
            row["artists_queued"],
            row["tags_queued"],
        )
        for row in collect_dicts(result.queued)
    }


def test_crawl_matches_expected_results_for_each_budget(spark):
    runs = [
        crawl("free"),
        crawl("3 rows", 3),
        crawl("3 tags", max_tags=3),
        crawl("1 row", 1),
    ]
    response_rows = [
        {**page, "run_id": run["run_id"]} for run in runs for page in PAGES
    ]
    expected_order = [
        ("A", "chart_seed"),
        ("B", "rock"),
        ("C", "pop"),
        ("D", "indie"),
        ("E", "folk"),
    ]
    crawls_df = table(spark, [*runs, crawl("nothing landed")], CRAWL_RUNS)
    assert collect_crawl_outcomes(
        crawls_df, table(spark, response_rows, API_RESPONSES)
    ) == {
        "free": (expected_order, 8, 5),
        "3 rows": (expected_order[:2], 3, 3),
        "3 tags": (expected_order[:4], 7, 3),
        "1 row": ([], 1, 2),
        "nothing landed": ([], 0, 0),
    }


def test_crawl_stops_when_budget_is_exhausted(spark, monkeypatch):
    chained_pages = [top_tags_page(["0"])]
    for depth in range(30):
        chained_pages += [
            tag_page(str(depth), [f"A{depth}"]),
            artist_page(f"A{depth}", 500, [str(depth + 1)]),
        ]
    expand_spy = Mock(wraps=snowball._expand_tags)
    monkeypatch.setattr(snowball, "_expand_tags", expand_spy)
    input_dfs = table(spark, [crawl("crawl", 2)], CRAWL_RUNS), table(
        spark, chained_pages, API_RESPONSES
    )
    assert collect_crawl_outcomes(*input_dfs) == {
        "crawl": ([("A0", "0"), ("A1", "1")], 2, 3)
    }
    assert expand_spy.call_count == 2


@pytest.mark.parametrize("stop_early", [False, True])
def test_random_crawls_match_reference_for_all_budget_combinations(
    spark, monkeypatch, stop_early
):
    if not stop_early:
        monkeypatch.setattr(snowball, "MAX_TALLIED_CRAWLS", 0)
    rng = random.Random(3)
    cases = product([-1, 0, 2, 3, 4, 6, 9, 2**62], [0, 2, 3, 5, 8, 2**62], range(3))
    runs = [crawl(str(case), *case[:2]) for case in cases]
    response_rows = [
        attempt for run in runs for attempt in make_edge_case_crawl(rng, run["run_id"])
    ]
    crawls_df = table(spark, runs, CRAWL_RUNS)
    responses_df = table(spark, response_rows, API_RESPONSES)
    assert collect_crawl_outcomes(crawls_df, responses_df) == reference_crawl_outcomes(
        crawls_df, responses_df
    )


def test_sample_crawls_match_reference(spark, sample_dir):
    input_dfs = [
        scan_table(spark, sample_dir, name) for name in ("crawl_runs", "api_responses")
    ]
    assert collect_crawl_outcomes(*input_dfs) == reference_crawl_outcomes(*input_dfs)
