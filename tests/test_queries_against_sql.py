"""Compare each built-in query with its reference SQL, where a SQL equivalent exists."""

import pytest

from shelfpulse.plans import (
    changes_sql,
    demand_sql,
    drift_sql,
    features_sql,
    loading_sql,
    models_sql,
    pricing,
    pricing_sql,
)
from shelfpulse.plans.catalog import discover_queries
from tests.support import assert_distributed, assert_matches_sql, data_dir

CASES = [
    pytest.param(query, getattr(module, name.upper()), id=name)
    for name, query in discover_queries().items()
    for module in (
        changes_sql,
        demand_sql,
        drift_sql,
        features_sql,
        loading_sql,
        models_sql,
    )
    if hasattr(module, name.upper())
]
CASES.append(
    pytest.param(
        pricing.estimate_price_response, pricing_sql.ESTIMATE_PRICE_RESPONSE, id="price"
    )
)


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_sql_on_sample_dataset(
    spark, small_slices, no_broadcasts, query, sql
):
    shop_dir = data_dir("sf0.01")
    result_df = query(spark, shop_dir)
    assert_distributed(result_df)
    assert_matches_sql(result_df, sql, shop_dir)


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_sql_on_edge_case_dataset(spark, odd_shop, query, sql):
    assert_matches_sql(query(spark, odd_shop), sql, odd_shop)


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_sql_on_empty_dataset(spark, empty_shop, query, sql):
    assert_matches_sql(query(spark, empty_shop), sql, empty_shop)
