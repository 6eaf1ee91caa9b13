"""Builders for input rows. All names, IDs and text in the tests are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagflow.schemas import ARTISTS_RAW, INPUT_TABLES
from tagflow.sources.tables import table_path


def day(offset_days: float) -> datetime:
    """Return the UTC timestamp `offset_days` days after the start of 2025."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=offset_days)


def sighting(
    name: str | None, on: float = 0, tags: object = ("rock",), **columns
) -> dict:
    """Build a raw log row, serializing `tags` to JSON if it is a list or tuple."""
    return {
        "run_id": f"run-{on}",
        "run_ts": day(on),
        "artist_name": name,
        "mbid": "",
        "listeners": 1_000,
        "playcount": 1,
        "tags": json.dumps(tags) if isinstance(tags, list | tuple) else tags,
        "bio_summary": "",
        "source": "snowball",
        "discovery_tag": "",
        **columns,
    }


def crawl(
    run_id: str = "crawl", max_new_artists: int = 5_000, max_tags: int = 10_000
) -> dict:
    return {
        "run_id": run_id,
        "run_ts": day(100),
        "max_new_artists": max_new_artists,
        "max_tags": max_tags,
    }


def response(method: str, key: str, body: object, **columns) -> dict:
    """Build the response row for one API attempt, serializing `body` to JSON if it is a dict."""
    return {
        "run_id": "crawl",
        "phase": "discovery",
        "method": method,
        "request_key": key,
        "page": 1,
        "attempt": 0,
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        "fetched_at": day(100),
        **columns,
    }


def _named(names: Iterable[object]) -> list[dict]:
    return [{"name": name} for name in names]


def top_tags_page(tags: Iterable[object], **columns) -> dict:
    return response("tag.getTopTags", "", {"toptags": {"tag": _named(tags)}}, **columns)


def chart_page(listeners_by_artist: Mapping[object, object], **columns) -> dict:
    artists = [
        {"name": name, "listeners": count}
        for name, count in listeners_by_artist.items()
    ]
    return response(
        "chart.getTopArtists", "", {"artists": {"artist": artists}}, **columns
    )


def tag_page(tag: str, artists: Iterable[object], **columns) -> dict:
    body = {"topartists": {"artist": _named(artists)}}
    return response("tag.getTopArtists", tag, body, **columns)


def artist_page(
    requested_name: str,
    listeners: object,
    tags: Iterable[object],
    name: str | None = None,
    **columns,
) -> dict:
    artist = {
        "name": name,
        "stats": {"listeners": listeners},
        "tags": {"tag": _named(tags)},
    }
    return response("artist.getInfo", requested_name, {"artist": artist}, **columns)


def to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def table(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = ARTISTS_RAW
) -> DataFrame:
    """Create a DataFrame from the rows, filling missing columns with null."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write input tables to a folder as Parquet and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(rows, INPUT_TABLES[name]), table_path(str(folder), name)
        )
    return str(folder)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row.values()) for row in collect_dicts(selected_df)), key=repr)
