"""Check every query that has reference SQL against the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tabwright.errors import InputError
from tabwright.queries.catalog import all_queries, get_reference_sql
from tests.support import LARGE_TABLE_SETTINGS, assert_matches_sql, settings

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}
QUERIES_REQUIRING_TRAIN_ROWS = ("build_features", "fitted_params", "stream_encode_feed")

# Data directory fixtures and the Spark settings used to query each one.
CASES = {"small_data": {}, "odd_data": LARGE_TABLE_SETTINGS, "empty_data": {}}


@pytest.fixture(scope="module", params=CASES)
def case(request):
    return request.param


@pytest.fixture(scope="module")
def comparisons(spark, request, case):
    """Run the selected comparisons concurrently, since a single query on tiny tables leaves most cores idle."""
    data_dir = request.getfixturevalue(case)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare_with_sql(query):
        assert_matches_sql(query(spark, data_dir), data_dir, get_reference_sql(query))

    with settings(spark, CASES[case]), ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(compare_with_sql, query)
            for name, query in QUERIES.items()
            if name in selected
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, case, name):
    if case == "empty_data" and name in QUERIES_REQUIRING_TRAIN_ROWS:
        with pytest.raises(InputError, match="no value for age"):
            comparisons[name].result()
    else:
        comparisons[name].result()
