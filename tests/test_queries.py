"""Compare each named query with its reference SQL statement."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from tagflow.cli import discover_queries
from tagflow.queries import catalogue, crawl, history
from tagflow.schemas import INPUT_TABLES
from tests.comparison import assert_same_rows, run_sql
from tests.rows import write_tables

QUERIES = discover_queries()

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
} | {
    "stream_artists_clean": catalogue.ARTISTS_CLEAN_SQL,
    "stream_tag_co_occurrence": catalogue.TAG_CO_OCCURRENCE_SQL,
    "stream_artist_documents": crawl.ARTIST_DOCUMENTS_SQL,
    "stream_change_events": history.ARTIST_CHANGE_EVENTS_SQL,
}

# The edge-case tables have too few tags to form a deep tag graph, and no realistic documents.
QUERIES_REQUIRING_SAMPLE_TABLES = (
    "artist_documents",
    "artists_clean",
    "crawl_timing",
    "derived_table_faults",
    "embedding_schedule_replay",
    "follow_corrected_log",
    "frequent_tag_sets",
    "merged_catalogue",
    "policy_preview",
    "restore_retracted_runs",
    "retract_runs",
    "tag_co_occurrence",
    "tag_components",
    "tag_hierarchy",
    "tag_hops",
    "tag_triangles",
    "top_artists_per_tag",
    "vector_provenance",
)


def run_selected_queries(request, spark, data_dir):
    """Run the queries for all selected tests that use the requesting fixture.

    Queries run concurrently because each small job leaves most cores idle.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        names = (test.callspec.params["name"] for test in tests)
        return {name: pool.submit(run_query, name) for name in names}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_TABLES, ())
    )


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir):
    return run_selected_queries(request, spark, odd_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, sample_dir):
    return run_selected_queries(request, spark, sample_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql_on_edge_cases(on_odd_rows, odd_dir, name):
    expected = run_sql(STATEMENTS[name], odd_dir)
    assert expected.num_rows
    assert_same_rows(on_odd_rows[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(on_empty_tables, empty_dir, name):
    result = on_empty_tables[name].result()
    if name == "stream_quality_metrics":
        assert not result.num_rows, "nothing is measured before the first row arrives"
    if name in STATEMENTS:
        assert_same_rows(result, run_sql(STATEMENTS[name], empty_dir))


@pytest.mark.parametrize("name", QUERIES_REQUIRING_SAMPLE_TABLES)
def test_query_matches_reference_sql_on_sample_tables(
    on_sample_tables, sample_dir, name
):
    assert_same_rows(
        on_sample_tables[name].result(), run_sql(STATEMENTS[name], sample_dir)
    )
