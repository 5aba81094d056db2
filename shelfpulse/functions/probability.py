"""P-value expressions for the drift tests, evaluated on one summary row per test."""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    exp,
    greatest,
    least,
    lit,
    pi,
    reflect,
    sqrt,
    when,
)

from shelfpulse.functions import exact_ks

# Pickle the two small helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(exact_ks)

MIN_P_VALUE = 1e-9
MAX_EXACT_ROWS = 10_000

# Above this scaled statistic, every Kolmogorov-Smirnov (KS) p-value is far below MIN_P_VALUE.
_SCALED_KS_CUTOFF = 4.0


def _zero_small_p_value(p_value: Column) -> Column:
    return when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)


def chi_square_p_value(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the upper-tail chi-square p-value, using Spark's bundled Commons Math library."""
    p_value = reflect(
        lit("org.apache.commons.math3.special.Gamma"),
        lit("regularizedGammaQ"),
        degrees_of_freedom / 2.0,
        statistic / 2.0,
    )
    return when(degrees_of_freedom == 0, 1.0).when(
        statistic.isNotNull(), _zero_small_p_value(p_value.cast("double"))
    )


def normal_p_value(z: Column) -> Column:
    """Return the two-sided p-value under the standard normal distribution."""
    return chi_square_p_value(z * z, lit(1))


def _effective_sample_size(n: Column, m: Column) -> Column:
    return n.cast("double") * m / (n + m)


def asymptotic_ks_p_value(statistic: Column, n: Column, m: Column) -> Column:
    """Return the asymptotic two-sample KS p-value from the Kolmogorov distribution.

    Uses one series expansion when the scaled statistic is below 1 and another otherwise. Each
    converges to double precision within four terms on its range.
    """
    scaled_squared = statistic * statistic * _effective_sample_size(n, m)
    alternating_series = sum(
        (-1) ** (k - 1) * exp(-2 * k * k * scaled_squared) for k in (1, 2, 3, 4)
    )
    theta_series = sum(
        exp(-((k * pi()) ** 2) / (8 * scaled_squared)) for k in (1, 3, 5)
    )
    return (
        when(scaled_squared == 0, 1.0)
        .when(scaled_squared < 1, 1 - sqrt(2 * pi() / scaled_squared) * theta_series)
        .otherwise(_zero_small_p_value(2 * alternating_series))
    )


def ks_p_value(
    statistic: Column, n: Column, m: Column, small_sample_law: bool = False
) -> Column:
    """Return the two-sided, two-sample KS p-value.

    The result is exact for up to 10,000 rows per sample and asymptotic otherwise. The approximation
    is poor when only one sample exceeds that limit. In that case, ``small_sample_law`` treats the
    larger sample as the true distribution and uses the exact one-sample test.
    """

    @arrow_udf("double")
    def exact_ks_udf(
        statistics: pa.Array, sizes: pa.Array, other_sizes: pa.Array
    ) -> pa.Array:
        def compute_p_value(
            statistic: float | None, size: int, other_size: int | None
        ) -> float | None:
            if statistic is None:
                return None
            if other_size is None:
                return exact_ks.one_sample_p_value(statistic, size)
            return exact_ks.two_sample_p_value(statistic, size, other_size)

        inputs = (column.to_pylist() for column in (statistics, sizes, other_sizes))
        return pa.array(list(map(compute_p_value, *inputs)), pa.float64())

    effective_size = _effective_sample_size(n, m)
    use_two_sample = greatest(n, m) <= MAX_EXACT_ROWS
    allow_one_sample = lit(small_sample_law) & (least(n, m) <= MAX_EXACT_ROWS)
    below_cutoff = statistic * sqrt(effective_size) < _SCALED_KS_CUTOFF
    exact_p_value = exact_ks_udf(
        when((use_two_sample | allow_one_sample) & below_cutoff, statistic),
        when(use_two_sample, n).otherwise(F.round(effective_size).cast("bigint")),
        when(use_two_sample, m),
    )
    return coalesce(
        _zero_small_p_value(exact_p_value), asymptotic_ks_p_value(statistic, n, m)
    )
