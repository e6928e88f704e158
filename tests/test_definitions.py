"""Test that each query with a SQL definition returns exactly the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from matchflow.queries import definitions, named_queries
from tests.support import assert_same_rows, run_sql_definition, collect_rows

QUERIES_WITH_DEFINITIONS = {
    name: query
    for name, query in named_queries().items()
    if name in definitions.names()
}


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run the selected tests' queries on four threads, since small queries leave most cores idle."""

    def run_query(name):
        return collect_rows(QUERIES_WITH_DEFINITIONS[name](spark, folder))

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    executor = ThreadPoolExecutor(4)
    yield {
        name: executor.submit(run_query, name) for name in dict.fromkeys(query_names)
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition(results, folder, name):
    expected = run_sql_definition(name, folder)
    assert expected, "the tables should give this query something to find"
    assert_same_rows(results[name].result(), expected)
