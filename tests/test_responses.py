"""Tests for decoding raw API responses. The malformed bodies are synthetic."""

from tagflow.schemas import API_RESPONSES
from tagflow.sources import responses
from tests.rows import chart_page, response, table, tag_page, collect_sorted_tuples

GOOD = {"artist": {"bio": {"summary": "the word error is harmless"}}}


def attempts(request_key, *outcomes):
    return [
        response(
            "artist.getInfo",
            request_key,
            body,
            attempt=attempt_number,
            http_status=status,
        )
        for attempt_number, (status, body) in enumerate(outcomes)
    ]


def test_first_non_retryable_response_within_four_attempts_determines_outcome(spark):
    response_rows = [
        *attempts(
            "retried",
            (429, GOOD),
            (None, None),
            (200, '{"a": 1} trailing'),
            (200, GOOD),
        ),
        *attempts("too late", *[(500, "")] * 4, (200, GOOD)),
        *attempts("error first", (200, {"error": None}), (200, GOOD)),
        *attempts("error later", (200, GOOD), (200, {"error": 6})),
        *attempts("empty object", (200, {}), (200, GOOD)),
        *attempts("no object", (200, "[1]"), (200, GOOD)),
    ]
    successful_df = responses.get_successful_responses(
        table(spark, response_rows, API_RESPONSES)
    )
    assert collect_sorted_tuples(successful_df, "request_key", "attempt") == [
        ("error later", 0),
        ("retried", 3),
    ]


def test_malformed_fields_use_defaults_without_affecting_other_fields(spark):
    tags = [{"name": " A "}, "b", None, {"name": 3}, [{"name": "c"}], {"name": "D"}]
    artists = {
        "a": {
            "name": 5,
            "mbid": {},
            "tags": "",
            "stats": {"listeners": 7, "playcount": 7.5},
        },
        "b": {
            "stats": [1],
            "tags": {"tag": tags},
            "bio": "text",
            "name": " B ",
            "mbid": "m",
        },
        "c": {
            "tags": {"tag": {"name": "lone"}},
            "bio": {"summary": " hi <a href"},
            "name": " ",
        },
        "d": ["no object"],
    }
    response_rows = [
        response("artist.getInfo", key, {"artist": body})
        for key, body in artists.items()
    ]
    documents_df = responses.decode_artist_info(
        table(spark, response_rows, API_RESPONSES)
    )
    assert collect_sorted_tuples(documents_df.drop("run_id", "phase")) == [
        ("a", "a", "", 7, 0, [], ""),
        ("b", "B", "m", 0, 0, ["a", "d"], ""),
        ("c", "", "", 0, 0, [], "hi"),
        ("d", "d", "", 0, 0, [], ""),
    ]


def test_chart_filters_by_listeners_before_deduplicating(spark):
    response_rows = [
        chart_page({"Act": 99, " ": 500, "ACT": "100"}),
        chart_page({"act": 900}, page=7),
    ]
    seeds_df = responses.seed_rows(
        responses.decode_chart(table(spark, response_rows, API_RESPONSES))
    )
    assert collect_sorted_tuples(seeds_df, "page", "pos", "artist_name") == [
        (1, 3, "ACT")
    ]


def test_tag_artist_limit_counts_dropped_entries(spark):
    responses_df = table(
        spark, [tag_page("rock", ["a", None, "a", "b"])], API_RESPONSES
    )
    tag_artists_df = responses.decode_tag_artists(responses_df, width=3)
    assert collect_sorted_tuples(tag_artists_df, "pos", "artist_name") == [
        (1, "a"),
        (3, "a"),
    ]


def test_duplicate_json_key_does_not_break_list_decoding(spark):
    entries = '[{"name": "x"}, {"name": "y", "url": "1", "url": "2"}, {"name": "z"}]'
    bodies = {
        "tag.getTopTags": '{"toptags": {"tag": %s}}',
        "tag.getTopArtists": '{"topartists": {"artist": %s}}',
        "artist.getInfo": '{"artist": {"tags": {"tag": %s}}}',
    }
    pages = [response(method, "key", body % entries) for method, body in bodies.items()]
    responses_df = table(spark, pages, API_RESPONSES)
    expected_names = [("x",), ("y",), ("z",)]
    assert (
        collect_sorted_tuples(responses.decode_top_tags(responses_df), "tag")
        == expected_names
    )
    assert (
        collect_sorted_tuples(responses.decode_tag_artists(responses_df), "artist_name")
        == expected_names
    )
    assert collect_sorted_tuples(
        responses.decode_artist_info(responses_df), "tags"
    ) == [(["x", "y", "z"],)]
