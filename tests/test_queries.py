"""Tests that each query with an exact result matches its brute-force reference and equivalent SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from terrashelf.queries.registry import equivalent_sql
from tests.support.comparison import CollectedResult, assert_same_rows
from tests.support.queries import REFERENCE_IMPLEMENTATIONS, QUERIES, run_sql

SQL = equivalent_sql()
MAX_CONCURRENT_QUERIES = 4
# Physical operators that compare all pairs of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected tests' queries. They run concurrently because small queries leave cores idle."""

    def run_query(name, archive_dir):
        return CollectedResult(QUERIES[name](spark, archive_dir))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        (case["name"], case["source"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["source"]).folder
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
@pytest.mark.parametrize("source", ["odd", "sample"])
def test_query_matches_brute_force_and_sql(results, request, source, name):
    tables = request.getfixturevalue(source)
    result = results[name, source].result()
    expected = list(REFERENCE_IMPLEMENTATIONS[name](tables))
    assert expected, "the archive does not exercise this query"
    assert_same_rows(result, expected)
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in result.plan
    ]
    if name in SQL:
        assert_same_rows(result, run_sql(SQL[name], tables.folder, result.columns))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name != "usage_report_publish"]
)
@pytest.mark.parametrize("source", ["empty"])
def test_query_runs_on_empty_archive(results, empty, source, name):
    expected = (
        REFERENCE_IMPLEMENTATIONS[name](empty)
        if name in REFERENCE_IMPLEMENTATIONS
        else []
    )
    assert_same_rows(results[name, source].result(), expected)
