"""Test every query that has a reference SQL statement on sample, messy and empty exports."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tracklake.analytics import queries as analytics
from tracklake.analytics import sql as analytics_sql
from tracklake.plans import queries as jobs
from tracklake.plans import sql as jobs_sql
from tracklake.plans import steps
from tracklake.quality import queries as quality
from tracklake.quality import sql as quality_sql
from tracklake.streaming import queries as streams
from tracklake.streaming import sql as streams_sql

CONCURRENT_QUERIES = 6
MODULES = (
    (jobs, jobs_sql),
    (steps, jobs_sql),
    (quality, quality_sql),
    (analytics, analytics_sql),
    (streams, streams_sql),
)
QUERIES = [
    pytest.param(query, getattr(statements, name.upper()), id=name)
    for module, statements in MODULES
    for name, query in vars(module).items()
    if callable(query) and hasattr(statements, name.upper())
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield a comparison future per selected test. Running serially would leave most cores idle."""

    def compare(query, sql, data_dir):
        assert_matches_sql(query(spark, data_dir), data_dir, sql)

    pool = ThreadPoolExecutor(CONCURRENT_QUERIES)
    futures = {}
    for test in request.session.items:
        if test.module is request.module:
            params = test.callspec.params
            data_dir = request.getfixturevalue(params["export"])
            futures[params["query"], params["sql"], params["export"]] = pool.submit(
                compare, params["query"], params["sql"], data_dir
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("export", ["sample_dir", "messy_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_query_matches_sql(comparisons, query, sql, export):
    comparisons[query, sql, export].result()
