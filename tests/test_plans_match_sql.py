"""Test each exact query against independent reference SQL on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedgauge.plans.catalog import PLANS, get_expected_sql
from tests.comparing import assert_same_rows, collect, run_duckdb

PLANS_WITH_REFERENCE_SQL = [
    name for name, plan in PLANS.items() if get_expected_sql(plan)
]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def results(request, spark):
    """Yield futures of the (Spark, DuckDB) results for each selected query, keyed by name.

    Small jobs spend most of their time waiting, so several run concurrently.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["results"] == request.param
    }

    def run_on_both_engines(plan):
        return collect(plan(spark, data_dir)), run_duckdb(
            data_dir, get_expected_sql(plan)
        )

    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_on_both_engines, PLANS[name])
        for name in PLANS_WITH_REFERENCE_SQL
        if name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(results, name):
    assert_same_rows(*results[name].result())
