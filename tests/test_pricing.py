import math

import pytest

from shelfpulse.jobs.end_to_end import orders_to_prices
from shelfpulse.jobs.pricing import serve_prices
from shelfpulse.operators.model import DemandModel
from shelfpulse.operators.pricing import (
    DECISION_COLUMNS,
    compute_confidence_calibration,
    compute_daily_uplift,
)
from shelfpulse.plans import pricing, pricing_sql
from shelfpulse.plans.shop import read_shop_table
from shelfpulse.schemas import CHANGE_LOG, ORDERS, PRICE_REQUESTS
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    at,
    data_dir,
    make_change_log_row,
    make_order,
)

HIGH = (True, 0.95, 1.2)
NORMAL = (False, 0.80, 1.0)
UNDECIDED = (None, None, None)


def test_serve_prices_scores_valid_requests_and_retains_invalid_ones(
    spark, run_store, tmp_path
):
    cases = [
        (15.5, 14, HIGH),
        (11.0, 99, HIGH),
        (1e300, -1, HIGH),
        (10.0, 14, NORMAL),
        (-1e300, 0, NORMAL),
        (15.5, None, UNDECIDED),
        *(
            (avg_quantity, 14, UNDECIDED)
            for avg_quantity in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    rows = [
        (n, None, None, avg_quantity, hour)
        for n, (avg_quantity, hour, _) in enumerate(cases)
    ]
    assert_rows_equal(
        serve_prices(
            spark, add_parquet_file(tmp_path, rows * 2, PRICE_REQUESTS), run_store
        ),
        [
            (n, *inputs, decision != UNDECIDED, *decision)
            for n, (*inputs, decision) in enumerate(cases)
        ],
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (pricing.serve_price_decisions, pricing_sql.DISTINCT_REQUESTS),
        (pricing.stream_price_decisions, pricing_sql.VALID_REQUESTS),
        (pricing.current_product_multipliers, pricing_sql.LATEST_WINDOWS),
        (pricing.stream_orders_to_prices, pricing_sql.STREAMED_FEATURES),
        (pricing.stream_prices_from_live_demand, pricing_sql.LAST_LIVE_WINDOWS),
        (pricing.orders_to_prices_end_to_end, pricing_sql.LOGGED_INSERT_AVERAGES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
@pytest.mark.parametrize("shop", ["sample_shop", "odd_shop"])
def test_price_decisions_on_full_dataset(spark, odd_shop, shop, query, sql):
    shop_dir = odd_shop if shop == "odd_shop" else data_dir("sf0.01")
    decisions_df = query(spark, shop_dir)
    assert_matches_sql(decisions_df.drop(*DECISION_COLUMNS), sql, shop_dir)
    label_matches = []
    for row in decisions_df.collect():
        if row.avg_quantity is None or not row.asDict().get("valid", True):
            assert row[-3:] == UNDECIDED
        else:
            assert row[-3:] in (HIGH, NORMAL)
            label_matches.append(row.high_demand == (row.avg_quantity > 10))
    assert sum(label_matches) >= 0.97 * len(label_matches) > 0


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (pricing.confidence_calibration, pricing_sql.CONFIDENCE_CALIBRATION),
        (pricing.price_uplift_by_day, pricing_sql.PRICE_UPLIFT_BY_DAY),
    ],
    ids=["calibration", "uplift"],
)
def test_calibration_and_uplift_match_sql_on_sample_dataset(spark, query, sql):
    assert_matches_sql(query(spark, data_dir("sf0.01")), sql, data_dir("sf0.01"))


def test_calibration_and_uplift_match_sql_on_edge_case_dataset(spark, odd_shop):
    stump = {"feature": "avg_quantity", "at_most": 10, "low": -1.0, "high": 1.0}
    model = DemandModel(["avg_quantity"], [stump])
    calibration_df = compute_confidence_calibration(
        model, read_shop_table(spark, odd_shop, "product_stats")
    )
    assert_matches_sql(calibration_df, pricing_sql.CONFIDENCE_CALIBRATION, odd_shop)
    uplift_df = compute_daily_uplift(
        model, read_shop_table(spark, odd_shop, "source_orders")
    )
    assert_matches_sql(uplift_df, pricing_sql.PRICE_UPLIFT_BY_DAY, odd_shop)


def test_end_to_end_pipeline_resumes_after_empty_change_log(spark, tmp_path):
    orders_path = add_parquet_file(tmp_path / "orders", [make_order(1, 50)], ORDERS)
    work_dir = f"{tmp_path}/home"
    log_path = add_parquet_file(tmp_path / "log", [], CHANGE_LOG)
    assert orders_to_prices(spark, orders_path, log_path, work_dir).isEmpty()
    add_parquet_file(
        log_path,
        [
            make_change_log_row(1, "c", make_order(2, 20)),
            make_change_log_row(11, "c", make_order(3, 2)),
        ],
        CHANGE_LOG,
    )
    assert_rows_equal(
        orders_to_prices(spark, orders_path, log_path, work_dir),
        [(7, at(0), 20.0, 12, *HIGH), (7, at(10), 2.0, 12, *NORMAL)],
    )
