"""Check crawl elapsed time and wait times against a hand-computed example."""

from datetime import timedelta

from tagflow.operators.timing import crawl_timing
from tagflow.plans.ingest import ingest_run
from tagflow.schemas import API_RESPONSES, CRAWL_RUNS
from tests.rows import crawl, day, response, table, collect_sorted_tuples


def attempt(request_key, attempt_number, status, seconds=0, body="{}", run_id="busy"):
    fetched_at = day(100) + timedelta(seconds=seconds)
    columns = {
        "run_id": run_id,
        "attempt": attempt_number,
        "http_status": status,
        "fetched_at": fetched_at,
    }
    return response("artist.getInfo", request_key, body, **columns)


def test_elapsed_and_wait_times_are_computed_per_crawl(spark, warehouse):
    attempts = [
        # Succeeds on the third attempt after 1s and 30s backoffs; duplicate and later attempts add none.
        attempt("A", 0, 200, body="{"),
        *[attempt("A", 1, 429)] * 2,
        attempt("A", 2, 200),
        attempt("A", 3, 429),
        # Exhausts the retry limit after 15s and 8s backoffs.
        attempt("B", 0, 429),
        attempt("B", 3, None),
        attempt("B", 4, 200, seconds=9.95),
        attempt("A", 0, 200, seconds=9.949999, run_id="brief"),
        attempt("A", 0, 200, seconds=-5, run_id="early"),
    ]
    crawls_df = table(spark, map(crawl, ["brief", "busy", "early", "idle"]), CRAWL_RUNS)
    responses_df = table(spark, attempts, API_RESPONSES)
    expected = [
        ("brief", 9, 0.25, 0),
        ("busy", 10, 0.5, 54),
        ("early", 0, 0.25, 0),
        ("idle", 0, 0, 0),
    ]
    assert collect_sorted_tuples(crawl_timing(crawls_df, responses_df)) == expected
    ledger_df = ingest_run(warehouse, crawls_df, responses_df).ledger_rows
    assert collect_sorted_tuples(ledger_df, "run_id", "elapsed_seconds") == [
        row[:2] for row in expected
    ]
