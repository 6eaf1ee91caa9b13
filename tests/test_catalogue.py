"""Tests for the clean table, the pair table and their row policy, with hand-computed results."""

from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tagflow.operators.cleaning import artists_clean, build_clean_without_text
from tagflow.operators.cooccurrence import generate_pairs, tag_co_occurrence
from tagflow.sources.tables import scan_table
from tests.comparison import assert_same_rows
from tests.rows import sighting, table, collect_sorted_tuples

LOG = [
    sighting("Alpha", 1, ["rock"]),
    sighting("ALPHA", 2, ["pop", "rock"], listeners=1_000_000, source="refresh"),
    sighting("Beta", 1, ["rock", "pop"], listeners=100_000),
    sighting("Beta", 2, ["jazz"], listeners=99),
    sighting("Gamma", 1, ["rock", "pop", "rock"], listeners=10_000),
    sighting("Delta", 1, ["pop", "rock"]),
    sighting("Delta", 2, []),
    sighting("Eps", 2, [], source="chart_seed", listeners=9_999),
    sighting("Eps", 2, ["jazz", "pop"]),
    sighting("Straße", 1, ["pop"]),
    sighting("STRASSE", 2, "[cut off", source="chart_seed", listeners=100),
    sighting("Eta", 2, '{"a": 1}'),
    sighting(None),
    sighting("  "),
]


def test_keeps_latest_valid_row_without_falling_back_to_older_rows(spark):
    clean_df = artists_clean(table(spark, LOG))
    assert collect_sorted_tuples(
        clean_df, "artist_name", "tag_count", "popularity_tier"
    ) == [
        ("ALPHA", 2, "mega"),
        ("Beta", 2, "major"),
        ("Eps", 2, "niche"),
        ("Gamma", 3, "mid"),
        ("STRASSE", None, "niche"),
    ]


def test_clean_table_without_text_has_the_same_rows(spark, odd_dir):
    log_df = scan_table(spark, odd_dir, "artists_raw")
    no_text_df = build_clean_without_text(log_df.repartition(5))
    assert_same_rows(no_text_df, artists_clean(log_df).select(no_text_df.columns))


def test_duplicate_tag_is_weighted_twice_but_artist_is_counted_once(spark):
    pairs_df = tag_co_occurrence(artists_clean(table(spark, LOG)))
    assert collect_sorted_tuples(pairs_df) == [("pop", "rock", 3, 1_120_000, 280_000.0)]


def test_tiles_cover_every_pair_exactly_once(spark):
    arrays_df = spark.range(9).select(
        "id", F.slice(lit(list(range(8))), 1, "id").alias("values")
    )
    pairs_df = generate_pairs(
        arrays_df, col("values"), {"n": lit(1)}, by=["id"], tile_width=3
    )
    expected = [
        (size, a, b, 1) for size in range(9) for a, b in combinations(range(size), 2)
    ]
    assert sorted(collect_sorted_tuples(pairs_df)) == expected


def test_long_tag_lists_are_not_truncated(spark):
    tags = [f"tag{number}" for number in range(300)]
    log_df = table(spark, [sighting(name, tags=[*tags, name]) for name in "abc"])
    assert tag_co_occurrence(artists_clean(log_df)).count() == 300 * 299 // 2
