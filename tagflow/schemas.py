"""Declared schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()
TAG_LIST = ArrayType(STRING)
VECTOR = ArrayType(FloatType())


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def columns(**types: DataType) -> StructType:
    """Build a schema from the given column names and types, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def require_columns(actual: StructType, expected: StructType, table_name: str) -> None:
    """Raise SchemaMismatchError if any expected column is missing or has the wrong data type."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")


ARTISTS_RAW = columns(
    run_id=STRING,
    run_ts=TIMESTAMP,
    artist_name=STRING,
    mbid=STRING,
    listeners=LONG,
    playcount=LONG,
    tags=STRING,
    bio_summary=STRING,
    source=STRING,
    discovery_tag=STRING,
)

STAGED_ARTISTS = columns(staged_id=LONG, **dict.fromkeys(ARTISTS_RAW.names, STRING))

RUN_LEDGER = columns(
    run_id=STRING,
    run_ts=TIMESTAMP,
    status=STRING,
    rows_written=LONG,
    new_artists_added=LONG,
    updates_written=LONG,
    artists_seen_total=LONG,
    tags_discovered=LONG,
    elapsed_seconds=LONG,
    config=STRING,
)

CRAWL_RUNS = columns(
    run_id=STRING, run_ts=TIMESTAMP, max_new_artists=LONG, max_tags=LONG
)

API_RESPONSES = columns(
    run_id=STRING,
    phase=STRING,
    method=STRING,
    request_key=STRING,
    page=INT,
    attempt=INT,
    http_status=INT,
    body=STRING,
    fetched_at=TIMESTAMP,
)

ARTISTS_CLEAN = columns(
    artist_name=STRING,
    mbid=STRING,
    listeners=LONG,
    playcount=LONG,
    bio_summary=STRING,
    source=STRING,
    discovery_tag=STRING,
    run_id=STRING,
    run_ts=TIMESTAMP,
    tags=TAG_LIST,
    tag_count=LONG,
    popularity_tier=STRING,
)

MERGED_CATALOGUE = columns(
    artist_name=STRING,
    names=ArrayType(STRING),
    listeners=LONG,
    playcount=LONG,
    popularity_tier=STRING,
    run_ts=TIMESTAMP,
    tags=TAG_LIST,
)

TAG_CO_OCCURRENCE = columns(
    tag_a=STRING,
    tag_b=STRING,
    artist_count=LONG,
    total_listeners=LONG,
    avg_listeners=DOUBLE,
)

ARTIST_EMBEDDINGS = columns(
    artist_name=STRING,
    bio_embedding=VECTOR,
    bio_hash=STRING,
    embedded_at=TIMESTAMP,
    source_run_id=STRING,
)

METRIC_RESULTS = columns(
    metric_name=STRING, table_name=STRING, value=DOUBLE, measurement_time=TIMESTAMP
)

SEARCH_REQUESTS = columns(request_id=LONG, artist_name=STRING, phrase=STRING)

INPUT_TABLES = {
    "api_responses": API_RESPONSES,
    "artist_embeddings": ARTIST_EMBEDDINGS,
    "artists_raw": ARTISTS_RAW,
    "crawl_runs": CRAWL_RUNS,
    "metric_results": METRIC_RESULTS,
    "run_ledger": RUN_LEDGER,
    "search_requests": SEARCH_REQUESTS,
    "staged_artists": STAGED_ARTISTS,
}
