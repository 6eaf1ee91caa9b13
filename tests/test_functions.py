"""Test column expressions against hand-computed values. Malformed inputs are synthetic."""

from datetime import UTC, date, datetime

from pyspark.sql.functions import col

from tagflow.functions.json_text import is_valid_json
from tagflow.functions.measures import listener_drift, popularity_tier, safe_percent
from tagflow.functions.tags import normalize_tags, parse_tags, tag_set, tags_changed
from tagflow.functions.text import clean_bio, has_text, strip_text, to_count, words
from tagflow.functions.times import parse_instant, utc_date, utc_month
from tagflow.schemas import TIMESTAMP, LONG, TAG_LIST, STRING, columns
from tests.rows import collect_dicts, table


def assert_function_cases(spark, function, input_types, cases):
    """Assert that the function returns the expected value for each (*inputs, expected) case."""
    schema = columns(**{f"c{i}": data_type for i, data_type in enumerate(input_types)})
    input_df = table(spark, [dict(zip(schema.names, case)) for case in cases], schema)
    results = collect_dicts(
        input_df.select(function(*map(col, schema.names)).alias("result"))
    )
    assert [(*case[:-1], row["result"]) for case, row in zip(cases, results)] == cases


def test_strip_text_removes_only_leading_and_trailing_unicode_whitespace(spark):
    cases = [(" \t a b　\n", "a b"), ("​a", "​a"), (" \x1f", ""), (None, None)]
    assert_function_cases(spark, strip_text, [STRING], cases)


def test_has_text_treats_only_null_and_ascii_spaces_as_blank(spark):
    assert_function_cases(
        spark,
        has_text,
        [STRING],
        [(None, False), ("  ", False), ("\t", True), (" ", True)],
    )


def test_to_count_returns_zero_for_invalid_input(spark):
    invalid_inputs = [None, "", "n/a", "1,000", "5.0", "4e3", "٥", "5 5", str(2**63)]
    valid_cases = [("12", 12), (" +012\n", 12), (str(-(2**63)), -(2**63))]
    assert_function_cases(
        spark, to_count, [STRING], valid_cases + [(text, 0) for text in invalid_inputs]
    )


def test_clean_bio_cuts_at_link_then_strips_then_truncates(spark):
    cases = [
        (" Hi. <a href=x>more</a> tail", "Hi."),
        ("<b>x</b> <A HREF=y>", "<b>x</b> <A HREF=y>"),
        ("  " + "𝄞" * 1_999 + " z", "𝄞" * 1_999 + " "),
        (None, ""),
    ]
    assert_function_cases(spark, clean_bio, [STRING], cases)


def test_words_tokenizes_unicode_text(spark):
    assert_function_cases(
        spark,
        words,
        [STRING],
        [("Re-Mix, Песня 7!", ["re", "mix", "песня", "7"]), ("…", [])],
    )


def test_is_valid_json_requires_exactly_one_strict_json_value(spark):
    valid = ["null", "5", ' {"a": 1, "a": 2}\n', '["]"]']
    invalid = [
        None,
        "",
        " ",
        "{'a': 1}",
        "[NaN]",
        "[1,]",
        "{} {}",
        "1,2",
        "[]]",
        '"\t"',
        "<html>",
    ]
    assert_function_cases(
        spark,
        is_valid_json,
        [STRING],
        [(t, True) for t in valid] + [(t, False) for t in invalid],
    )


def test_parse_tags_preserves_order_duplicates_and_nulls(spark):
    valid_cases = [
        ('["b", 1990, null, "b"]', ["b", "1990", None, "b"]),
        (' ["]"] ', ["]"]),
        ("[]", []),
    ]
    invalid_inputs = [
        None,
        "",
        "null",
        '"a"',
        '{"a": []}',
        "['a']",
        '["a"',
        '["a"]]',
        '["a"], []',
        "5 ]",
    ]
    assert_function_cases(
        spark,
        parse_tags,
        [STRING],
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_normalize_tags_drops_empty_names_before_stripping(spark):
    cases = [([" Rock ", "", None, " ", "rock"], ["rock", "", "rock"]), (None, [])]
    assert_function_cases(spark, normalize_tags, [TAG_LIST], cases)


def test_tag_sets_are_sorted_by_code_point(spark):
    assert_function_cases(
        spark,
        tag_set,
        [TAG_LIST],
        [(["𝄞", None, "ｚ", "a", "a"], ["a", "ｚ", "𝄞"]), (None, [])],
    )


def test_tag_lists_are_compared_as_multisets(spark):
    cases = [
        (["b", None, "a"], ["a", "b", None], False),
        (None, [], False),
        (["a"], ["a", "a"], True),
        (["a"], ["a", None], True),
    ]
    assert_function_cases(spark, tags_changed, [TAG_LIST, TAG_LIST], cases)


def test_popularity_tier_lower_bounds_are_inclusive(spark):
    cases = [(9_999, "niche"), (10_000, "mid"), (100_000, "major"), (1_000_000, "mega")]
    assert_function_cases(spark, popularity_tier, [LONG], cases)


def test_listener_drift_avoids_division_by_zero_and_overflow(spark):
    cases = [
        (1_000, 1_100, 0.1),
        (1_000, 900, 0.1),
        (0, 1, 1.0),
        (-(2**62), 2**62, 2.0**63),
    ]
    assert_function_cases(spark, listener_drift, [LONG, LONG], cases)


def test_safe_percent_rounds_half_up(spark):
    assert_function_cases(
        spark, safe_percent, [LONG, LONG], [(1, 16, 6.3), (3, 2_000, 0.2), (0, 0, None)]
    )


def test_parse_instant_rejects_invalid_timestamps_and_defaults_to_utc(spark):
    valid_cases = [
        ("2025-06-30 02:00:00", datetime(2025, 6, 30, 2, tzinfo=UTC)),
        (
            "2024-02-29T05:30:00.5+05:30",
            datetime(2024, 2, 29, 0, 0, 0, 500_000, tzinfo=UTC),
        ),
    ]
    invalid_inputs = [
        "2025-02-29 00:00:00",
        "2025-06-30 24:00:00",
        "2025-06-30 23:59:60",
        "2025-06-30 02:00:00+05:60",
        "2025-06-30 02:00:00.1234567",
        "2025-06-30 02:00:00\n",
        "0000-01-01 00:00:00",
    ]
    assert_function_cases(
        spark,
        parse_instant,
        [STRING],
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_utc_date_and_month_handle_pre_epoch_timestamps(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    assert_function_cases(
        spark, utc_date, [TIMESTAMP], [(timestamp, date(1969, 12, 31))]
    )
    assert_function_cases(
        spark, utc_month, [TIMESTAMP], [(timestamp, date(1969, 12, 1))]
    )
