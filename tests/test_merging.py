"""Test artist entity resolution against a hand-computed example."""

from tagflow.queries.network import merged_catalogue
from tests.rows import artist_page, sighting, collect_sorted_tuples, write_tables


def test_only_confirmed_aliases_are_merged(spark, tmp_path):
    log = [
        # Old and New are linked through Between, which has too few listeners for the clean table.
        sighting("Old", 1, ["hip-hop", None], mbid="one", listeners=50_000),
        sighting("Between", mbid="one", listeners=1),
        sighting("New", 0, ["jazz"], mbid="one"),
        sighting("New", 2, [], source="chart_seed", listeners=200),
        sighting(" new ", 0, ["Zydeco"]),
        # Not merged: a shared MBID without a name correction, and vice versa.
        sighting("Sharer", 0, ["hip hop"], mbid="one"),
        sighting("Namesake", 0, ["hip hop"], mbid="two"),
        sighting("Bare", 0, None, source="chart_seed"),
    ]
    corrections = {"Old": "Between", "between": "New", "Namesake": "New"}
    responses = [
        artist_page(requested, 1_000, [], corrected)
        for requested, corrected in corrections.items()
    ]
    merged_df = merged_catalogue(
        spark, write_tables(tmp_path, artists_raw=log, api_responses=responses)
    )
    assert collect_sorted_tuples(
        merged_df, "artist_name", "names", "listeners", "popularity_tier", "tags"
    ) == [
        ("Bare", ["Bare"], 1_000, "niche", []),
        ("Namesake", ["Namesake"], 1_000, "niche", ["hip hop"]),
        ("New", ["New", "Old", " new "], 200, "niche", ["Zydeco", "hip hop", "jazz"]),
        ("Sharer", ["Sharer"], 1_000, "niche", ["hip hop"]),
    ]
