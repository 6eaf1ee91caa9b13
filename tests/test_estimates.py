"""Test approximate aggregates against exact values and models against held-out data."""

import hashlib
import math
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from tagflow.operators.cleaning import filter_valid_observations
from tagflow.queries import audit, catalogue, learning, tags, vectors
from tagflow.queries.common import read_clean, read_log
from tests.rows import day, collect_dicts, sighting, collect_sorted_tuples, write_tables


@pytest.fixture(scope="module")
def artists(spark, sample_dir):
    return {
        row["artist_name"]: row for row in collect_dicts(read_clean(spark, sample_dir))
    }


def tags_of(artist):
    return [tag for tag in artist["tags"] or [] if tag is not None]


def held_out(name):
    return hashlib.sha256(name.encode()).hexdigest()[0] in "012"


def sort_tags_by_frequency(tag_sets):
    counts = Counter(tag for artist_tags in tag_sets for tag in set(artist_tags))
    return sorted(counts, key=lambda tag: (-counts[tag], tag))


def test_distinct_artists_are_estimated_within_five_percent(spark, tmp_path):
    rng = random.Random(0)
    log = [
        sighting(f"act {rng.randrange(40_000)}", day_offset)
        for day_offset in (0, 29.9, 30, 90) * 12_000
    ]
    data_dir = write_tables(
        tmp_path, artists_raw=[*log, sighting("ACT 1", 91), sighting(" ", 92)]
    )
    valid_rows = collect_sorted_tuples(
        filter_valid_observations(read_log(spark, data_dir)), "run_ts", "artist_name"
    )
    estimates = collect_dicts(audit.approx_distinct_artists(spark, data_dir))
    assert (
        sum(row["valid_rows"] for row in estimates) == len(valid_rows)
        and len(estimates) == 5
    )
    for row in estimates:
        for column, days in {
            "artists_day": 1,
            "artists_30d": 30,
            "artists_to_date": 999,
        }.items():
            start, end = row["run_day"] - timedelta(days), row["run_day"]
            exact = len(
                {
                    name.upper()
                    for run_ts, name in valid_rows
                    if start < run_ts.date() <= end
                }
            )
            assert row[column] == pytest.approx(exact, rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, tmp_path):
    sizes = {"lone": 1, "few": 7, "many": 5_000}
    log = [
        sighting(f"{tag} {rank}", tags=[tag, tag, None], listeners=100 + rank)
        for tag, size in sizes.items()
        for rank in range(1, size + 1)
    ]
    result = collect_sorted_tuples(
        tags.approx_listener_quantiles(spark, write_tables(tmp_path, artists_raw=log))
    )
    assert {row[0]: row[1] for row in result} == sizes
    for _, size, *estimates in result:
        for quantile, value in zip((0.5, 0.9, 0.99), estimates):
            low = math.floor((quantile - 0.005) * size)
            high = math.ceil((quantile + 0.005) * size)
            assert max(low, 1) <= value - 100 <= min(high, size)


def test_main_tag_classifier_outperforms_majority_class_baseline(
    spark, sample_dir, artists
):
    classes = sort_tags_by_frequency(map(tags_of, artists.values()))[:20]
    rows = collect_dicts(learning.predict_main_tag(spark, sample_dir))
    assert len(rows) == sum(
        bool((a["bio_summary"] or "").strip(" ")) for a in artists.values()
    )
    for row in rows:
        name = row["artist_name"]
        main_tag = next((tag for tag in classes if tag in tags_of(artists[name])), None)
        split = (
            "unlabelled" if main_tag is None else "test" if held_out(name) else "train"
        )
        assert (row["main_tag"], row["split"]) == (main_tag, split)
        assert row["predicted_tag"] in classes
    majority_class = sort_tags_by_frequency(
        [row["main_tag"]] for row in rows if row["split"] == "train"
    )[0]
    test_rows = [row for row in rows if row["split"] == "test"]
    accuracy = np.mean([row["predicted_tag"] == row["main_tag"] for row in test_rows])
    assert (
        accuracy
        > np.mean([row["main_tag"] == majority_class for row in test_rows]) + 0.3
    )


def test_held_out_artists_are_excluded_from_training(spark, tmp_path):
    names = [name for i in range(60) if held_out(name := f"Act {i}")]
    log = [
        sighting(name, tags=["z", "a", "b", "z", None], bio_summary="loud")
        for name in names
    ]
    data_dir = write_tables(tmp_path, artists_raw=log)
    assert set(
        collect_sorted_tuples(
            learning.predict_main_tag(spark, data_dir), "predicted_tag"
        )
    ) == {(None,)}
    suggestions = collect_sorted_tuples(
        learning.suggest_missing_tags(spark, data_dir), "hidden_tag", "suggestions"
    )
    assert suggestions == [("z", [])] * len(names)


def test_tag_suggestions_outperform_popularity_baseline(spark, sample_dir, artists):
    rows = collect_dicts(learning.suggest_missing_tags(spark, sample_dir))
    assert len(rows) == sum(bool(tags_of(artist)) for artist in artists.values())
    for row in rows:
        artist_tags = tags_of(artists[row["artist_name"]])
        is_test_row = len(set(artist_tags)) >= 3 and held_out(row["artist_name"])
        assert row["hidden_tag"] == (artist_tags[-1] if is_test_row else None)
        row["visible"] = set(artist_tags) - {row["hidden_tag"]}
    ranked_tags = sort_tags_by_frequency(row["visible"] for row in rows)
    for row in rows:
        assert len(set(row["suggestions"]) & set(ranked_tags) - row["visible"]) == 5
        row["guess"] = [tag for tag in ranked_tags if tag not in row["visible"]][:5]
    model_hit_rate, baseline_hit_rate = (
        np.mean(
            [
                row["hidden_tag"] in row[key]
                for row in rows
                if row["hidden_tag"] is not None
            ]
        )
        for key in ("suggestions", "guess")
    )
    assert model_hit_rate > baseline_hit_rate + 0.5


def test_forecast_outperforms_last_value_baseline(spark, sample_dir):
    forecast_df = learning.forecast_listeners(spark, sample_dir).filter(
        "actual_listeners IS NOT NULL"
    )
    columns = ("actual_listeners", "predicted_listeners", "last_listeners")
    actual, predicted, baseline = np.log(collect_sorted_tuples(forecast_df, *columns)).T
    assert len(actual) >= 200
    assert np.median(abs(predicted - actual)) < 0.25 * np.median(abs(baseline - actual))


def test_forecast_avoids_data_leakage_and_stays_finite(spark, tmp_path):
    log = [
        *(
            sighting("doubling", day_offset, listeners=n)
            for day_offset, n in ((0, 100), (80, 200), (160, 999))
        ),
        *(
            sighting("jumpy", day_offset, listeners=n)
            for day_offset, n in ((-9_000, 100), (-8_999, 2**62))
        ),
        *[sighting("seen once", 5)] * 2,
    ]
    forecast_df = learning.forecast_listeners(
        spark, write_tables(tmp_path, artists_raw=log)
    )
    doubling_row, spike_row = collect_sorted_tuples(forecast_df)
    assert doubling_row == (
        "DOUBLING",
        200,
        day(160),
        999,
        pytest.approx(400, rel=0.01),
    )
    assert spike_row[2:4] == (day(181), None) and math.isfinite(spike_row[4])


def test_tags_with_shared_neighbors_are_similar_without_co_occurring(spark, tmp_path):
    log = [
        sighting(f"{genre}{variant}{n}", tags=[f"{genre} {variant}", f"{genre} {n}"])
        for genre in ("metal", "folk", "house")
        for variant in ("one", "two")
        for n in range(3)
    ]
    data_dir = write_tables(
        tmp_path, artists_raw=[*log, sighting("hermit", tags=["alone"])]
    )
    rows = {
        row["tag"]: row for row in collect_dicts(learning.tag_vectors(spark, data_dir))
    }
    assert len(rows) == 16 and rows["alone"]["alike_tag"] is None
    assert np.allclose([np.linalg.norm(row["vector"]) for row in rows.values()], 1)
    for genre in ("metal", "folk", "house"):
        assert rows[f"{genre} one"]["alike_tag"] == f"{genre} two"


def test_high_degree_tag_still_matches_a_non_co_occurring_tag(spark, tmp_path):
    clique_tags = [f"scene {i}" for i in range(40)]
    log = [
        sighting("all", tags=[*clique_tags, "hub"]),
        sighting("other", tags=["hub", "outsider"]),
    ]
    result_df = learning.tag_vectors(spark, write_tables(tmp_path, artists_raw=log))
    most_similar = dict(collect_sorted_tuples(result_df, "tag", "alike_tag"))
    assert {most_similar[tag] for tag in clique_tags} == {"outsider"} and most_similar[
        "hub"
    ] is None


def test_layout_includes_all_tags_and_keeps_co_occurring_tags_close(
    spark, sample_dir, artists
):
    layout_df = learning.tag_map_layout(spark, sample_dir)
    positions = {
        tag: complex(x, y)
        for tag, x, y in collect_sorted_tuples(layout_df, "tag", "x", "y")
    }
    assert set(positions) == set(sort_tags_by_frequency(map(tags_of, artists.values())))
    assert len(set(positions.values())) == len(positions)
    pairs = collect_sorted_tuples(
        catalogue.tag_co_occurrence(spark, sample_dir), "tag_a", "tag_b"
    )
    points = np.array(list(positions.values()))
    mean_edge_length = np.mean([abs(positions[a] - positions[b]) for a, b in pairs])
    assert mean_edge_length < 0.4 * abs(points[:, None] - points).mean()


def test_phrase_search_includes_related_bios_without_keyword_matches(spark, tmp_path):
    bios = {
        "Both": "The act plays gamelan on a bronze gong",
        "One": "The act plays a bronze gong",
        "Other words": "The act casts bronze",
        **{f"Unrelated {i}": f"The act plays a tune{i}" for i in range(30)},
    }
    phrases = ["Gamelan, gong!", None, " ", "unheard"]
    data_dir = write_tables(
        tmp_path,
        artists_raw=[sighting(name, bio_summary=bio) for name, bio in bios.items()],
        search_requests=[
            {"request_id": n, "phrase": phrase} for n, phrase in enumerate(phrases)
        ],
    )
    matches = collect_dicts(vectors.bio_phrase_search(spark, data_dir).orderBy("rank"))
    assert {row["request_id"] for row in matches} == {0}
    assert [(row["artist_name"], row["matched_words"]) for row in matches[:3]] == [
        ("Both", ["gamelan", "gong"]),
        ("One", ["gong"]),
        ("Other words", []),
    ]


def test_phrase_search_handles_inflections_and_unsegmented_scripts(spark, tmp_path):
    bios = {
        "Rock": "loud guitars",
        "Trio": "東京のジャズバンドです",
        "Pop": "She danced to a melody",
    }
    phrases = ["guitar", "ジャズ", "Dancing melodies"]
    data_dir = write_tables(
        tmp_path,
        artists_raw=[sighting(name, bio_summary=bio) for name, bio in bios.items()],
        search_requests=[
            {"request_id": n, "phrase": phrase} for n, phrase in enumerate(phrases)
        ],
    )
    matches_df = vectors.bio_phrase_search(spark, data_dir)
    assert collect_sorted_tuples(
        matches_df, "request_id", "artist_name", "matched_words"
    ) == [
        (0, "Rock", ["guitar"]),
        (1, "Trio", ["ジャズ"]),
        (2, "Pop", ["dancing", "melodies"]),
    ]
