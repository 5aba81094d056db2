"""Check that approximate queries match exact results within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pytest

from shelfpulse.operators.sketches import estimate_day_over_day_ks, profile_columns
from shelfpulse.plans import changes, drift
from shelfpulse.plans.changes_sql import CAPTURE_LAGS
from tests.support import assert_rows_equal, at, data_dir, create_df, open_shop_database


@pytest.fixture(params=["sample_shop", "odd_shop"])
def shop(request, odd_shop):
    return odd_shop if request.param == "odd_shop" else data_dir("sf0.1")


def collect_sorted_groups(shop_dir, sql):
    """Run a (key, value) query on a shop dataset and return the sorted values for each key."""
    with open_shop_database(shop_dir) as database:
        grouped_sql = (
            f"SELECT part, list(x ORDER BY x) FROM ({sql}) pairs(part, x) GROUP BY part"
        )
        return dict(database.sql(grouped_sql).fetchall())


def assert_percentile(estimate, sorted_values, quantile):
    first_rank = bisect_left(sorted_values, estimate) + 1
    last_rank = bisect_right(sorted_values, estimate)
    rank_tolerance = 0.005 * len(sorted_values) + 1
    assert first_rank <= last_rank
    assert (
        first_rank - rank_tolerance
        <= quantile * len(sorted_values)
        <= last_rank + rank_tolerance
    )


def test_approx_capture_lag_is_within_tolerance(spark, shop):
    lags_by_hour = collect_sorted_groups(shop, CAPTURE_LAGS)
    hourly_stats = changes.approx_capture_lag(spark, shop).collect()
    assert sorted(row.hour_start for row in hourly_stats) == sorted(lags_by_hour)
    for hour, count, max_lag, *percentiles in hourly_stats:
        assert (count, max_lag) == (len(lags_by_hour[hour]), lags_by_hour[hour][-1])
        assert percentiles == sorted(percentiles)
        for estimate, quantile in zip(percentiles, (0.5, 0.95, 0.99), strict=True):
            assert_percentile(estimate, lags_by_hour[hour], quantile)


def test_approx_feature_profile_is_within_tolerance(spark, shop):
    profiles = drift.approx_feature_profile(spark, shop).collect()
    assert len({row[:2] for row in profiles}) == len(profiles) == 6
    for row in profiles:
        is_derived = row[:2] == ("product_stats", "hour_of_day")
        column = "hour(window_start)" if is_derived else row.column_name
        groups = collect_sorted_groups(
            shop,
            f"SELECT isfinite({column}::DOUBLE) IS TRUE, {column} FROM {row.table_name}",
        )
        values = groups[True]
        assert row[2:6] == (
            len(groups.get(False, [])),
            len(values),
            values[0],
            values[-1],
        )
        assert row.mean_value == pytest.approx(np.mean(values))
        assert row.distinct_values == pytest.approx(len(set(values)), rel=0.05, abs=1)
        for estimate, quantile in zip(row[-3:], (0.25, 0.5, 0.75)):
            assert_percentile(estimate, values, quantile)


def test_profile_of_column_without_finite_values(spark):
    df = create_df(spark, [(None,), (math.nan,), (-math.inf,)], "x double")
    assert_rows_equal(
        profile_columns(df, ["x"]), [("x", 3, 0, None, None, None, 0, None, None, None)]
    )


def test_approx_order_drift_is_within_tolerance(spark, shop):
    daily_amounts = collect_sorted_groups(
        shop, "SELECT order_timestamp::DATE, total_amount::DOUBLE FROM source_orders"
    )
    pairs = {
        day: (daily_amounts.get(day - timedelta(1)), daily_amounts[day])
        for day in daily_amounts
        if day
    }
    estimates = drift.approx_order_drift(spark, shop).collect()
    assert sorted(row.order_day for row in estimates) == sorted(
        d for d in pairs if pairs[d][0]
    )
    for day, *sample_sizes, estimate in estimates:
        previous_cdf, current_cdf = (
            np.searchsorted(sample, sum(pairs[day], []), "right") / len(sample)
            for sample in pairs[day]
        )
        assert sample_sizes == [len(sample) for sample in pairs[day]]
        assert estimate == pytest.approx(
            abs(previous_cdf - current_cdf).max(), abs=0.01
        )


def test_day_over_day_ks_compares_only_consecutive_days(spark):
    amounts = {0: 1.0, 1: 1.0, 2: 5.0, 4: 5.0}
    rows = [(at(day * 86_400), amount) for day, amount in amounts.items()] + [
        (None, 1.0)
    ]
    ks_df = estimate_day_over_day_ks(
        create_df(spark, rows, "time timestamp_ntz, x double"), "time", "x"
    )
    assert_rows_equal(
        ks_df, [(at(86_400).date(), 1, 1, 0.0), (at(2 * 86_400).date(), 1, 1, 1.0)]
    )
