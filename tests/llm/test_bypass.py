"""Tests for the key prefilter that lets non-matching rows bypass a join."""

from tagflow.llm.bypass import MAX_FILTERED_KEYS, split_by_keys
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.rows import collect_sorted_tuples


def test_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(400_000)
    candidates, bypassed = split_by_keys(df, "id", df.filter("id % 2 = 0"), 200_000)
    assert bypassed.filter("id % 2 = 0").isEmpty()
    assert 199_000 < bypassed.count() == 400_000 - candidates.count()


def test_handles_null_and_duplicate_keys_and_empty_or_oversized_key_sets(spark):
    df = with_conflicting_columns(
        make_df(spark, zip([None, "a", "a", "b"]), "name string"), "word bits"
    )
    keys = make_df(spark, zip([None, "a", "a"]), "word string")
    candidates, bypassed = split_by_keys(df, "name", keys, 3)
    assert (candidates.count(), collect_sorted_tuples(bypassed)) == (
        3,
        [("b", "extra", "extra")],
    )
    assert collect_sorted_tuples(
        split_by_keys(df, "name", keys.limit(0), 0)[1]
    ) == collect_sorted_tuples(df)
    assert [
        s.count() for s in split_by_keys(df, "name", keys, MAX_FILTERED_KEYS + 1)
    ] == [4, 0]
