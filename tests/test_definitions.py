"""Tests that each query with a reference SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallylake.definitions import list_definition_names
from tallylake.queries import QUERIES
from tallylake.session import session_settings
from tests.support.compare import (
    CLUSTER_LIKE_CONF,
    assert_tables_equal,
    run_reference_sql,
)

QUERIES_WITH_REFERENCE_SQL = [
    name for name in QUERIES if name in list_definition_names()
]
CONF_BY_DATASET = {"sample_dir": {}, "odd_dir": CLUSTER_LIKE_CONF}


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def runs(request, spark):
    """Yield a data directory and futures for the selected queries, run concurrently to save time."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    query_names = [case["name"] for case in cases if case["runs"] == request.param]

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    with session_settings(spark, CONF_BY_DATASET[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        yield data_dir, {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(runs, name):
    data_dir, futures = runs
    expected = run_reference_sql(name, data_dir)
    assert expected.num_rows > 0
    assert_tables_equal(futures[name].result(), expected)
