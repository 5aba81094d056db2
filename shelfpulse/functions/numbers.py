"""Numeric expressions that handle untrusted input safely."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    isnan,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value.cast("double")) <= sys.float_info.max, value)


def exceeds(value: Column, threshold: float) -> Column:
    """Check whether ``value`` is strictly greater than ``threshold``; false for null and NaN.

    Spark treats NaN as greater than any number, so a plain comparison would return true.
    """
    return coalesce((value > threshold) & ~isnan(value), lit(False))


def truncated_mean(total: Column, count: Column) -> Column:
    """Return the mean of integers truncated toward zero, or null if ``count`` is zero."""
    return when(count > 0, call_function("div", total, count)).cast("double")


def hash_fraction(seed: int, *keys: Column | str) -> Column:
    """Hash ``seed`` and ``keys`` to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)
