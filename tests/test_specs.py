"""Check that every query with a SQL specification returns the same result as its spec.

Spark is mostly idle during such small jobs, so each class runs its selected checks concurrently.
"""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_spec
from tillsight.catalog import QUERIES
from tillsight.errors import DataQualityError
from tillsight.sql_specs import has_spec

QUERIES_WITH_SPECS = [name for name in QUERIES if has_spec(name)]
FIXED_ROW_COUNTS = {
    "column_profile": 28,
    "warehouse_constraint_report": 13,
    "fraud_model_backtest": 3,
}


def run_selected_checks(request, check: Callable[[str], object]) -> dict[str, Future]:
    selected_tests = [test for test in request.session.items if test.cls is request.cls]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in query_names}


def assert_query_matches_spec(spark, name: str, data_dir: str) -> list[tuple]:
    return assert_matches_spec(QUERIES[name](spark, data_dir), name, data_dir)


def test_dispute_risk_scores_raises_without_approved_payments(spark, empty_dir):
    with pytest.raises(DataQualityError, match="no payment is approved"):
        QUERIES["dispute_risk_scores"](spark, empty_dir)
