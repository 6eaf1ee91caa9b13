"""Small versions of all input tables, with frequent ties, nulls, duplicates and malformed values.

All data is synthetic, including the deliberately corrupted JSON and timestamps.
"""

import hashlib
import random
from pathlib import Path

from tests.rows import (
    artist_page,
    chart_page,
    crawl,
    day,
    sighting,
    tag_page,
    top_tags_page,
    write_tables,
)

_TAGS = ["rock", "pop", "post rock", "post-rock", "Post_Rock"]
_TAGS += ["", " ", "-", "日本", "𝄞", "ｚ", None, 7]
_NAMES = [f"Act {number}" for number in range(70)] + [
    "Ансамбль",
    "Act 1 ",
    "\t",
    " ",
    "",
    None,
]
_MALFORMED_TAGS = [
    None,
    "",
    "null",
    "[ ]",
    "[null]",
    '["rock"',
    "['rock']",
    '{"a": 1}',
    '["rock"] x',
]
_DAYS = [
    -20_200,
    0,
    0.001,
    0.002,
    30.999,
    31,
    31.01,
    61,
    125,
    155,
    155.001,
    155.002,
    181,
]
_LISTENERS = [
    None,
    -5,
    99,
    100,
    110,
    1_000,
    1_100,
    1_101,
    9_999,
    10_000,
    100_000,
    2**40,
]
_BIOS = [None, "", " ", "\t", "slow drums", "slow drums ", "loud guitars", "静かな歌"]
_TIMES = [
    "2025-06-30 02:00:00",
    "2025-07-02T02:00:00.123456+05:30",
    "2025-01-01T00:00:00Z",
    "2025-07-03 00:00:00-18:00",
    "2025-07-03 00:00:00+18:01",
    "2025-02-30 02:00:00",
    "2025-06-30",
    None,
]
_TIMES_OF_DAY = [0.25, 0.251, 0.252, 0.9]
_METRICS = [
    "DMF_NULL_ARTIST_NAME",
    "DMF_NICHE_RATE",
    "DMF_DUPLICATE_ARTISTS",
    "DMF_OTHER",
]
_CONFIGS = [
    None,
    '{"RUN_TIME_LIMIT_S": 300, "MAX_NEW_ARTISTS": 5, "MAX_TAGS": 7}',
    '{"MAX_TAGS": 7, "RUN_TIME_LIMIT_S": 300, "MAX_NEW_ARTISTS": "5"}',
    '{"RUN_TIME_LIMIT_S": 0.5, "MAX_TAGS": null}',
    '{"RUN_TIME_LIMIT_S": 300, "MAX_',
    "[300]",
]


def make_edge_case_log(rng: random.Random, rows: int = 700) -> list[dict]:
    """Generate skewed log rows, about a third of which share one artist name."""

    def make_row() -> dict:
        name = "Various" if rng.random() < 0.33 else rng.choice(_NAMES)
        tags = rng.choices(_TAGS, range(len(_TAGS), 0, -1), k=rng.randrange(7))
        return sighting(
            name.upper() if name and rng.random() < 0.2 else name,
            rng.choice(_DAYS[: rng.choice([6, 9, 13])]),
            rng.choice(_MALFORMED_TAGS) if rng.random() < 0.2 else tags,
            run_id=f"run-{rng.randrange(9)}",
            mbid=rng.choice([None, "", " ", " ", f"id{rng.randrange(150)}"]),
            listeners=rng.choice(_LISTENERS),
            playcount=rng.choice([None, 1, 2**35]),
            bio_summary=rng.choice(_BIOS),
            source=rng.choice(
                ["snowball", "snowball", "refresh", "chart_seed", "import", None]
            ),
            discovery_tag=rng.choice([None, "", "rock", "pop", "chart_seed"]),
        )

    log = [make_row() for _ in range(rows)]
    return log + rng.sample(log, rows // 10)


def make_edge_case_crawl(rng: random.Random, run_id: str) -> list[dict]:
    """Generate the API request attempts for one crawl of a small, densely linked catalogue."""
    artists = [
        f"{prefix} {number}" for prefix in ("Act", "ACT") for number in range(14)
    ]
    tags = [f"tag{number}" for number in range(12)]
    counts = [99, 100, "1100", " +1101 ", 2**40, "1,000", None, 500, 500, 500]

    def sample_names(values: list, limit: int) -> list:
        return rng.choices(
            [*values, *values, f" {values[0]}", " ", None], k=rng.randrange(limit)
        )

    pages = [top_tags_page(sample_names(tags, 3), page=page) for page in (1, 3)]
    pages += [
        chart_page(
            {name: rng.choice(counts) for name in sample_names(artists, 3)}, page=page
        )
        for page in (2, 1)
    ]
    pages += [tag_page(tag, sample_names(artists, 7)) for tag in tags]
    pages += [
        artist_page(
            name,
            rng.choice(counts),
            sample_names(tags, 5),
            rng.choice([None, name, name, rng.choice(artists), " "]),
            phase=phase,
        )
        for name in artists
        for phase in ("discovery", "refresh")
    ]
    failures = [
        {"http_status": 429},
        {"http_status": None, "body": None},
        {"body": '{"artist": {"na'},
        {"body": '{"error": 6}'},
        {"body": '{"error": "6"}'},
        {"body": "{}"},
    ]
    attempts = []
    for page in rng.sample(pages, len(pages) - 4):
        successful_attempt = rng.choice([0] * 9 + [1, 3, 4])
        attempts += [{**page, "attempt": successful_attempt}] * rng.choice([1, 1, 2])
        if rng.random() < 0.3:
            attempts.append({**page, "attempt": 2, **rng.choice(failures)})
    return [{**attempt, "run_id": run_id} for attempt in attempts]


def make_edge_case_vectors(rng: random.Random) -> list[dict]:
    """Generate embedding rows with duplicates, scalar multiples and each kind of invalid vector."""
    valid_vectors = [[rng.randrange(-8, 9) / 8 for _ in range(768)] for _ in range(12)]
    valid_vectors.append([2 * value for value in valid_vectors[0]])
    corrupted = [
        [value, *valid_vectors[0][1:]]
        for value in (None, float("nan"), float("inf"), float("-inf"))
    ]
    invalid_vectors = [None, [], [0.0] * 768, valid_vectors[0][:-1], *corrupted]
    names = list(
        dict.fromkeys(n for name in filter(None, _NAMES) for n in (name, name.upper()))
    )
    vectors = invalid_vectors + rng.choices(valid_vectors, k=110)
    hashes = [None, *(hashlib.sha256(bio.encode()).hexdigest() for bio in _BIOS[3:])]
    return [
        {"artist_name": name, "bio_embedding": vector, "bio_hash": rng.choice(hashes)}
        for name, vector in zip(rng.sample(names, len(vectors)), vectors)
    ]


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    counts = [None, " +150 ", "-3", "", "310.5", "4e3", "\t5", str(2**63)] + [
        "5000"
    ] * 12
    staged = [
        {
            **row,
            "staged_id": number,
            "run_id": rng.choice([None, *["late", "run-1"] * 4]),
            "run_ts": rng.choice(_TIMES),
            "listeners": rng.choice(counts),
            "playcount": rng.choice(counts),
            "bio_summary": rng.choice([*_BIOS, "𝄞" * 2_001]),
        }
        for number, row in enumerate(make_edge_case_log(rng, 300))
    ]
    ledger = [
        {
            "run_id": f"run-{number}",
            "run_ts": day(rng.choice([170, 171.25, 174.25, 179 + 1 / 12])),
            "status": rng.choice(["success", "success", "empty", "Success"]),
            "rows_written": rng.choice([None, 0, 80, 500]),
            "elapsed_seconds": rng.choice([None, 0, 239, 240]),
            "config": rng.choice(_CONFIGS),
        }
        for number in range(2, 30)
    ]
    measurements = [
        {
            "metric_name": rng.choices(_METRICS, [5, 5, 1, 5])[0],
            "table_name": rng.choice(["ARTISTS_RAW", "ARTISTS_CLEAN", "artists_clean"]),
            "value": rng.choice([None, float("nan"), -1.0, 0.0, 0.0, 2.0, 80.0]),
            "measurement_time": day(
                rng.randrange(172, 184) + rng.choice(_TIMES_OF_DAY)
            ),
        }
        for _ in range(260)
    ]
    crawls = [
        crawl("wide"),
        crawl("few artists", 6),
        crawl("few tags", max_tags=3),
        crawl("mute"),
    ]
    requested_names = [
        None,
        "Nobody",
        "various",
        "Act 1 ",
        "Act 3",
        "Act 3",
        "ACT 4",
        *_NAMES[5:20],
    ]
    write_tables(
        folder,
        artists_raw=make_edge_case_log(rng),
        staged_artists=staged,
        run_ledger=ledger,
        metric_results=measurements,
        crawl_runs=crawls,
        api_responses=[
            attempt
            for run_id in ("wide", "few artists", "few tags", "unlisted")
            for attempt in make_edge_case_crawl(rng, run_id)
        ],
        artist_embeddings=make_edge_case_vectors(rng),
        search_requests=[
            {"request_id": number, "artist_name": name, "phrase": rng.choice(_BIOS)}
            for number, name in enumerate(requested_names)
        ],
    )
