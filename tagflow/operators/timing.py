"""Per-crawl timing metrics: elapsed time, rate-limit pauses and retry backoff."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, lit, unix_micros, when

from tagflow.sources.responses import (
    MAX_ATTEMPTS,
    REQUEST_KEY_COLUMNS,
    is_terminal_attempt,
)

# The fetcher's pause after every request, the HTTP status that signals throttling, and the linear
# backoff step for throttled attempts. Other failures use exponential backoff.
PAUSE_SECONDS = 0.25
HTTP_TOO_MANY_REQUESTS = 429
THROTTLE_STEP_SECONDS = 15


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the seconds between two timestamps, rounded to tenths, then floored; at least 0."""
    micros = unix_micros(end) - unix_micros(start)
    return greatest(floor((micros + 50_000) / 1_000_000), lit(0))


def crawl_timing(crawls: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute each crawl's elapsed time to its last attempt, total pause time and total backoff.

    Duplicate rows count once. Response bodies are evaluated map-side, so they are never shuffled.
    """
    attempt = col("attempt")
    attempt_numbers = range(MAX_ATTEMPTS)
    requests = responses.groupBy(*REQUEST_KEY_COLUMNS).agg(
        F.max("fetched_at").alias("ended"),
        F.min(when(is_terminal_attempt(), attempt).otherwise(MAX_ATTEMPTS)).alias(
            "deciding"
        ),
        *(
            F.max(when(attempt == n, _backoff_seconds(n)).otherwise(0)).alias(
                f"wait{n}"
            )
            for n in attempt_numbers
        ),
    )
    backoff = sum(
        when(col("deciding") > n, col(f"wait{n}")).otherwise(0) for n in attempt_numbers
    )
    totals = requests.groupBy("run_id").agg(
        F.max("ended").alias("ended"),
        (count("*") * PAUSE_SECONDS).alias("pause_seconds"),
        F.sum(backoff).alias("backoff_seconds"),
    )
    elapsed = elapsed_seconds("run_ts", "ended").alias("elapsed_seconds")
    joined = crawls.join(totals, "run_id", "left")
    return joined.select("run_id", elapsed, "pause_seconds", "backoff_seconds").fillna(
        0
    )


def _backoff_seconds(attempt: int) -> Column:
    is_throttled = col("http_status") == HTTP_TOO_MANY_REQUESTS
    return when(is_throttled, THROTTLE_STEP_SECONDS * (attempt + 1)).otherwise(
        2**attempt
    )
