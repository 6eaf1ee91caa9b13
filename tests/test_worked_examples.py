"""Tests for report queries on small synthetic datasets with hand-calculated expected results."""

from datetime import date

import pytest

from tagflow.cli import discover_queries
from tests.rows import (
    artist_page,
    chart_page,
    day,
    response,
    sighting,
    tag_page,
    top_tags_page,
    collect_sorted_tuples,
    write_tables,
)

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
INFO = "artist.getInfo"


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        return collect_sorted_tuples(
            discover_queries()[name](spark, write_tables(tmp_path, **tables))
        )

    return run_query


def test_breach_ends_at_first_timestamp_without_violations(run):
    values = [(1, 79.9), (2, 80), (3, 10), (3, 95), (4, None), (5, 50), (6, 81)]
    metric = {"metric_name": "DMF_NICHE_RATE", "table_name": "ARTISTS_CLEAN"}
    measurements = [
        {**metric, "measurement_time": day(day_offset), "value": value}
        for day_offset, value in values
    ]
    assert [row[2:] for row in run("metric_breaches", metric_results=measurements)] == [
        (day(2), day(3), day(5), 2, 95),
        (day(6), day(6), None, 1, 81),
    ]


def test_funnel_assigns_each_row_its_first_matching_outcome(run):
    log = [sighting(" ", listeners=5), sighting("a", listeners=99), sighting("b")]
    log += [sighting("a", 40), sighting("a", 40), sighting("B", 40, [])]
    assert run("cleaning_funnel", artists_raw=log) == [
        (JANUARY, "blank_name", 1),
        (JANUARY, "superseded", 1),
        (JANUARY, "under_floor", 1),
        (FEBRUARY, "kept", 1),
        (FEBRUARY, "superseded", 1),
        (FEBRUARY, "untagged", 1),
    ]


def test_ledger_is_reconciled_with_the_log(run):
    log = [
        sighting("a", run_id=run_id) for run_id in ("crashed", "fine", "twice", "twice")
    ]
    rows_written = {"fine": 1, "twice": 1, "lost": 4, "silent": None}
    ledger = [
        {"run_id": run_id, "rows_written": count}
        for run_id, count in rows_written.items()
    ]
    assert run("ledger_reconciliation", artists_raw=log, run_ledger=ledger) == [
        ("crashed", 1, 1, None, "no_ledger_row"),
        ("fine", 1, 1, 1, "ok"),
        ("lost", 0, 0, 4, "rows_missing"),
        ("silent", 0, 0, None, "unknown"),
        ("twice", 2, 1, 1, "rows_surplus"),
    ]


def test_requests_are_classified_into_four_outcomes(run):
    responses = [
        *[response(INFO, "retried", "", http_status=429)] * 2,
        artist_page("retried", 500, [], attempt=1),
        response(INFO, "unknown", {"error": 6}),
        response(INFO, "refused", {"error": "6"}),
        response(INFO, "down", None, http_status=503),
        artist_page("down", 500, [], attempt=4),
    ]
    assert run("request_outcomes", api_responses=responses) == [
        ("crawl", INFO, 4, 1, 1, 1, 1, 6, 1)
    ]


CRAWL = [
    chart_page({"A": 500}),
    top_tags_page(["rock"]),
    tag_page("rock", ["A", "B", "Gone", "Small"]),
    tag_page("jazz", ["B", "C"]),
    tag_page("unreached", ["B"]),
    artist_page("A", 500, ["jazz", "folk", "folk"]),
    artist_page("Small", 99, ["noise"]),
    response(INFO, "B", None, http_status=500),
    response(INFO, "Gone", {"error": 6}),
]


def test_next_fetch_list_contains_exhausted_and_unattempted_requests(run):
    assert [row[2:] for row in run("next_fetch_list", api_responses=CRAWL)] == [
        ("B", "exhausted", 3),
        ("C", "never_asked", 1),
        ("folk", "never_asked", 1),
    ]


def test_crawl_reach_uses_shortest_path(run):
    hops = dict(row[2:] for row in run("crawl_reach", api_responses=CRAWL))
    assert hops == {
        "A": 0,
        "rock": 0,
        "B": 1,
        "Gone": 1,
        "Small": 1,
        "jazz": 1,
        "folk": 1,
        "C": 2,
    }


def test_rediscovered_artists_do_not_grow_the_catalogue(run):
    log = [
        sighting(name, day_offset)
        for day_offset, names in enumerate(["ab", "Acc ", "b"])
        for name in names
    ]
    assert run("catalogue_growth", artists_raw=log) == [
        ("run-0", day(0), 2, 2, 2),
        ("run-1", day(1), 2, 1, 3),
        ("run-2", day(2), 1, 0, 3),
    ]


def test_reverting_to_previous_state_creates_new_version(run):
    tag_lists = [["x", "y"], ["y", "x", "x"], [], ["x", "y"]]
    log = [sighting("a", day_offset, tags) for day_offset, tags in enumerate(tag_lists)]
    assert run("artist_versions", artists_raw=log) == [
        ("A", 1, day(0), day(2), "niche", ["x", "y"], 2),
        ("A", 2, day(2), day(3), "niche", [], 1),
        ("A", 3, day(3), None, "niche", ["x", "y"], 1),
    ]


def test_tag_churn_ignores_untagged_records(run):
    tags_by_day = {0: ["x"], 1: [], 2: ["x", "y"], 40: ["x"], 41: ["y", "x"]}
    log = [sighting("a", day_offset, tags) for day_offset, tags in tags_by_day.items()]
    assert run("tag_churn", artists_raw=log) == [
        (JANUARY, "y", 1, 0, 1),
        (FEBRUARY, "y", 1, 1, 1),
    ]


def test_tier_transitions_count_new_unchanged_promoted_and_removed_artists(run):
    log = [
        *map(sighting, "abc"),
        sighting("a", 70, listeners=10_000),
        sighting("b", 70, []),
    ]
    assert run("tier_transitions", artists_raw=log) == [
        (JANUARY, "absent", "niche", 3),
        (MARCH, "niche", "absent", 1),
        (MARCH, "niche", "mid", 1),
        (MARCH, "niche", "niche", 1),
    ]


def test_tag_pair_trend_includes_months_below_threshold(run):
    log = [sighting("a", 0, ["x", "y", "z"]), sighting("b", 40, ["y", "x", "x"])]
    log += [sighting("c", 40, ["x", "y"]), sighting("a", 70, ["x"])]
    assert run("tag_pair_trend", artists_raw=log) == [
        ("x", "y", JANUARY, 1, None),
        ("x", "y", FEBRUARY, 3, 2),
        ("x", "y", MARCH, 2, -1),
    ]


def test_growth_uses_thirty_day_lookback(run):
    listener_history = {
        "fast": {0: 100, 10: 200, 11: 900, 40: 800},
        "slow": {0: 1_000, 40: 1_500},
        "flat": {0: 500, 40: 500},
        "young": {11: 100, 40: 900},
    }
    log = [
        sighting(name, day_offset, listeners=n)
        for name, counts in listener_history.items()
        for day_offset, n in counts.items()
    ]
    assert run("rising_artists", artists_raw=log) == [
        ("niche", 1, "fast", 800, 200, day(10), 3.0),
        ("niche", 2, "slow", 1_500, 1_000, day(0), 0.5),
    ]


def test_tag_profile_counts_each_artist_once(run):
    log = [sighting("a", tags=["x", "x", None], listeners=101, playcount=None)]
    log += [sighting("b", tags=["x", "X"], listeners=1_000_000, playcount=7)]
    assert run("tag_profile", artists_raw=log) == [
        ("X", 1, 1_000_000, 7, 1_000_000, 1, 0, 0, 0),
        ("x", 2, 1_000_101, 7, 500_050.5, 1, 0, 0, 1),
    ]


GENRE_TAG_LISTS = [["doom", "metal", "rock"]] * 3 + [
    ["metal", "rock", "rare"],
    ["rock", "rare"],
]
TAG_HIERARCHY_ROWS = [
    sighting(str(i), tags=tags) for i, tags in enumerate(GENRE_TAG_LISTS)
]


def test_frequent_sets_include_their_subsets(run):
    assert sorted(run("frequent_tag_sets", artists_raw=TAG_HIERARCHY_ROWS)) == [
        (["doom", "metal"], 2, 3, 3_000, 0.6),
        (["doom", "metal", "rock"], 3, 3, 3_000, 0.6),
        (["doom", "rock"], 2, 3, 3_000, 0.6),
        (["metal", "rock"], 2, 4, 4_000, 0.8),
    ]


def test_parent_is_smallest_broader_tag(run):
    assert run("tag_hierarchy", artists_raw=TAG_HIERARCHY_ROWS) == [
        ("doom", 3, "metal", "rock", 2),
        ("metal", 4, "rock", "rock", 1),
        ("rock", 5, None, "rock", 0),
    ]


def test_only_niche_artists_with_a_shared_tag_are_recommended(run):
    log = [sighting(name, tags=["x", "y"]) for name in ("asked", "near")]
    log += [sighting("far", tags=["y"]), sighting("unrelated", tags=["z"])]
    log += [sighting("famous", tags=["x"], listeners=10_000)]
    vectors = dict.fromkeys(["asked", "unrelated", "famous"], [1, 0])
    vectors |= {"near": [4, 3], "far": [-3, 4]}
    embeddings = [
        {"artist_name": n, "bio_embedding": v + [0] * 766} for n, v in vectors.items()
    ]
    requests = [{"request_id": 1, "artist_name": "asked"}]
    tables = {
        "artists_raw": log,
        "artist_embeddings": embeddings,
        "search_requests": requests,
    }
    matches = run("similar_niche_artists", **tables)
    assert matches == [
        (1, 1, "near", pytest.approx(0.8), 1_000, 2),
        (1, 2, "far", pytest.approx(-0.6), 1_000, 1),
    ]
