"""Check that every exact query returns the same result as its reference SQL statement."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from crashlens import registry
from tests.support import assert_matches_sql

# Checked by their error bounds or held-out accuracy in test_sketches and test_models.
APPROXIMATE_QUERIES = {
    "approx_delivery_delay",
    "approx_heavy_keys",
    "approx_street_accidents",
    "approx_streets_rollup",
    "death_odds_regression",
    "death_risk_model",
    "district_accident_forecast",
    "hourly_lethality_bootstrap",
    "impute_missing_age",
    "rescue_base_placement",
    "street_typology",
}
QUERIES = registry.queries()


def check(name, spark, data_dir):
    query = QUERIES[name]
    sql_module = import_module(query.__module__.replace(".queries", ".sql"))
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, data_dir, getattr(sql_module, name.upper()))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.fixture(scope="module")
def outcomes(request, spark, strained, sample_dir, awkward_dir):
    """Run the selected cases concurrently, since one small query cannot saturate the cores."""
    case_args = {"sample": (spark, sample_dir), "awkward": (strained, awkward_dir)}
    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in test_items
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, data): pool.submit(check, name, *case_args[data]) for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in APPROXIMATE_QUERIES]
)
def test_query_matches_sql(outcomes, name, data):
    outcomes[name, data].result()
