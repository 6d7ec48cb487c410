"""Tests that every built-in query with a SQL equivalent returns the same rows as DuckDB."""

import importlib

import pytest

from sparkmart.cli import get_builtin_queries
from tests.compare import assert_matches_sql

QUERIES = get_builtin_queries()

ESTIMATES_AND_MODELS = {
    "approx_frequent_symbols",
    "approx_price_quantiles",
    "approx_symbol_coverage",
    "industry_from_summary",
    "price_risk_segments",
    "volatility_forecast",
}


@pytest.mark.parametrize("name", sorted(set(QUERIES) - ESTIMATES_AND_MODELS))
def test_query_matches_reference_sql(spark, data_dir, name):
    reference_sql = getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"),
        f"{name.upper()}_SQL",
    )
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, reference_sql, data_dir)

    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("EvalPython", "CartesianProduct", "NestedLoopJoin")
    )
