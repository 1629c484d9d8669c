"""Check that each query with reference SQL returns the same columns, types and rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from dimlake import queries
from tests.support.results import assert_matches_sql, get_reference_sql

QUERIES = {
    name: query
    for name, query in queries.discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def results(request, spark, datasets):
    """Run the selected cases concurrently, since scheduling overhead dominates on tiny tables."""

    def run_query(name, dataset):
        return QUERIES[name](spark, datasets[dataset]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["dataset"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["small", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, datasets, name, dataset):
    result = results[name, dataset].result()
    assert_matches_sql(result, datasets[dataset], get_reference_sql(QUERIES[name]))
