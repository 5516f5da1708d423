"""Tests that each catalog query with reference SQL matches it on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gaugeline.plans.catalog import QUERIES, get_reference_sql
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield a future per selected case. Four run at once, as a query on small tables uses only about one core."""

    def compare(name, data_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_reference_sql(QUERIES[name]), data_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(
                compare, case["name"], request.getfixturevalue(case["data"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
