"""Compare catalog queries with their reference SQL on standard, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from blotter.queries.catalog import all_queries
from blotter.queries.sql import load_statement
from tests.comparison import assert_matches_sql
from tests.rows import store_empty_tables, store_odd_tables

QUERIES = all_queries()

# These have no SQL equivalent. Their own test modules check them by brute force, tolerance or held-out error.
QUERIES_WITHOUT_SQL = {
    "approx_column_cardinality",
    "approx_distinct_events",
    "approx_reporting_delay",
    "cluster_neighborhoods",
    "forecast_neighborhood_months",
    "impute_missing_offense",
    "neighborhood_report_respelled",
    "neighborhood_spelling_fixes",
    "predict_attempts",
    "review_sample",
    "stream_closed_daily_counts",
}


@pytest.fixture(scope="module", params=["usual", "odd", "empty"])
def comparisons(request, spark, data_dir, tmp_path_factory):
    """Yield a comparison future per selected query. Small jobs mostly wait, so they run concurrently."""
    builders = {
        "usual": lambda directory: data_dir,
        "odd": store_odd_tables,
        "empty": store_empty_tables,
    }
    tables_dir = builders[request.param](tmp_path_factory.mktemp(request.param))
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, tables_dir), load_statement(name), tables_dir
        )

    pool = ThreadPoolExecutor(6)
    yield {
        case["name"]: pool.submit(compare_with_sql, case["name"])
        for case in cases
        if case["comparisons"] == request.param
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_without_sql_handles_empty_tables(spark, tmp_path, name):
    row_count = QUERIES[name](spark, store_empty_tables(tmp_path)).count()
    assert row_count == (13 if name == "approx_column_cardinality" else 0)
