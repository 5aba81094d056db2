import math
from datetime import datetime, timedelta, timezone
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import col, lit

from shelfpulse.functions import exact_ks, numbers, probability, times
from tests.support import create_df, to_epoch_micros

TIMESTAMPS = [
    datetime.min,
    datetime(1969, 12, 31, 23, 59, 59, 999_500),
    datetime(2025, 3, 9, 2, 30, 0, 1),
    datetime(2025, 11, 2, 1, 30),
    datetime.max,
]


def evaluate_expressions(spark, *expressions):
    return list(spark.range(1).select(*expressions).first())


@pytest.mark.parametrize("moment", TIMESTAMPS, ids=str)
def test_timestamp_conversions_are_exact_regardless_of_session_timezone(spark, moment):
    timestamp_col = times.time_literal(moment)
    assert evaluate_expressions(
        spark,
        times.epoch_micros(timestamp_col),
        times.epoch_millis(timestamp_col),
        times.epoch_micros(
            times.timestamp_to_ntz(times.ntz_to_timestamp(timestamp_col))
        ),
        times.epoch_micros(times.start_of_hour(timestamp_col)),
    ) == [
        to_epoch_micros(moment),
        to_epoch_micros(moment) // 1000,
        to_epoch_micros(moment),
        to_epoch_micros(moment.replace(minute=0, second=0, microsecond=0)),
    ]


def test_time_literal_converts_aware_datetime_to_utc(spark):
    timestamp = datetime(2025, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert evaluate_expressions(spark, times.time_literal(timestamp)) == [
        datetime(2025, 1, 1, 10)
    ]


def test_from_epoch_micros_returns_null_when_out_of_range(spark):
    out_of_range = [times.MIN_EPOCH_MICROS - 1, times.MAX_EPOCH_MICROS + 1, 2**63 - 1]
    assert (
        evaluate_expressions(
            spark, *(times.from_epoch_micros(lit(n)) for n in out_of_range)
        )
        == [None] * 3
    )


def test_numeric_helpers_handle_null_nan_and_infinity(spark):
    values = [10.0, 10.5, None, math.nan, math.inf, -math.inf]
    df = create_df(spark, zip(values), "x double")
    result = df.select(
        numbers.finite_or_null(col("x")), numbers.exceeds(col("x"), 10)
    ).collect()
    assert [row[0] for row in result] == [10.0, 10.5, None, None, None, None]
    assert [row[1] for row in result] == [False, True, False, False, True, False]


def test_mean_is_truncated_toward_zero(spark):
    cases = [(21, 2), (-7, 2), (-1, 3), (6_000_000_001, 3), (0, 0)]
    means = (numbers.truncated_mean(lit(total), lit(count)) for total, count in cases)
    assert evaluate_expressions(spark, *means) == [10.0, -3.0, 0.0, 2e9, None]


@pytest.mark.parametrize(("n", "m"), [(1, 1), (1, 6), (3, 8), (8, 3), (6, 4), (7, 7)])
def test_two_sample_p_value_matches_brute_force_enumeration(n, m):
    ks_statistics = []
    for first_sample in combinations(range(n + m), n):
        steps = (
            Fraction(1, n) if rank in first_sample else Fraction(-1, m)
            for rank in range(n + m)
        )
        ks_statistics.append(max(map(abs, accumulate(steps))))
    for statistic in {Fraction(0), *ks_statistics}:
        expected = sum(other >= statistic for other in ks_statistics) / len(
            ks_statistics
        )
        assert exact_ks.two_sample_p_value(float(statistic), n, m) == pytest.approx(
            expected, rel=1e-12
        )


@pytest.mark.parametrize("lead", [40, 120, 250])
def test_two_sample_p_value_is_precise_in_extreme_tail(lead):
    n = 3000
    terms = (
        (-1) ** (k - 1) * math.comb(2 * n, n - k * lead)
        for k in range(1, n // lead + 1)
    )
    closed_form = 2 * sum(terms) / math.comb(2 * n, n)
    assert exact_ks.two_sample_p_value(lead / n, n, n) == pytest.approx(
        closed_form, rel=1e-9
    )


def test_one_sample_p_value():
    assert exact_ks.one_sample_p_value(0.274, 10) == pytest.approx(
        1 - 0.6284796154565043
    )
    assert exact_ks.one_sample_p_value(0.9, 7) == pytest.approx(2 * 0.1**7)
    assert exact_ks.one_sample_p_value(1 / 7, 7) == pytest.approx(
        1 - math.factorial(7) / 7**7
    )
    assert (
        exact_ks.one_sample_p_value(0.05, 7),
        exact_ks.one_sample_p_value(1.0, 7),
    ) == (1.0, 0.0)
    two_sample_approximation = exact_ks.two_sample_p_value(0.3, 7, 50_000)
    assert exact_ks.one_sample_p_value(0.3, 7) == pytest.approx(
        two_sample_approximation, rel=1e-3
    )


@pytest.mark.parametrize("scaled_gap", [0.2, 0.7, 0.999, 1.0, 1.36, 3.0])
def test_asymptotic_p_value_matches_kolmogorov_series(spark, scaled_gap):
    series = 2 * sum(
        (-1) ** (k - 1) * math.exp(-2 * (k * scaled_gap) ** 2) for k in range(1, 500)
    )
    p_value = probability.asymptotic_ks_p_value(
        lit(scaled_gap / 10), lit(200), lit(200)
    )
    assert evaluate_expressions(spark, p_value) == [pytest.approx(series, rel=1e-12)]


def test_ks_p_value_selects_distribution_by_sample_size(spark):
    def compute_p_value(m, **options):
        return probability.ks_p_value(lit(0.3), lit(7), lit(m), **options)

    asymptotic_p_value = probability.asymptotic_ks_p_value(
        lit(0.3), lit(7), lit(10_001)
    )
    assert evaluate_expressions(
        spark,
        compute_p_value(10_000),
        compute_p_value(10_001),
        compute_p_value(10_001, small_sample_law=True),
    ) == [
        exact_ks.two_sample_p_value(0.3, 7, 10_000),
        *evaluate_expressions(spark, asymptotic_p_value),
        exact_ks.one_sample_p_value(0.3, 7),
    ]


@pytest.mark.parametrize(("n", "gap"), [(100, 0.1345), (101, 0.1345), (1000, 0.042)])
def test_one_sample_distribution_applies_across_small_sample_sizes(spark, n, gap):
    p_value = probability.ks_p_value(
        lit(gap), lit(n), lit(10**9), small_sample_law=True
    )
    one_sided = gap * sum(
        math.comb(n, j) * (1 - gap - j / n) ** (n - j) * (gap + j / n) ** (j - 1)
        for j in range(math.ceil(n * (1 - gap)))
    )
    assert evaluate_expressions(spark, p_value) == [
        pytest.approx(2 * one_sided, rel=1e-4)
    ]


def test_chi_square_and_normal_p_values(spark):
    assert evaluate_expressions(
        spark,
        probability.chi_square_p_value(lit(28.0), lit(2)),
        probability.chi_square_p_value(lit(0.0), lit(0)),
        probability.chi_square_p_value(lit(50.0), lit(2)),
        probability.chi_square_p_value(lit(1e15), lit(23)),
        probability.normal_p_value(lit(-1.96)),
    ) == [
        pytest.approx(math.exp(-14)),
        1.0,
        0.0,
        0.0,
        pytest.approx(math.erfc(1.96 / 2**0.5)),
    ]
