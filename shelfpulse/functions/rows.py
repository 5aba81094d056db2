"""Expressions that combine multiple columns of a row."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, max_by, struct


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; false if there are none."""
    return reduce(or_, conditions, lit(False))


def all_not_null(*columns: str) -> Column:
    """Check whether all ``columns`` are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def null_safe_equal(left: str, right: str, columns: Iterable[str]) -> Column:
    """Compare two aliased tables or structs on ``columns`` using null-safe equality."""
    return all_of(
        col(f"{left}.{name}").eqNullSafe(col(f"{right}.{name}")) for name in columns
    )


def max_row_by(order_by: Sequence[Column | str], columns: Sequence[str]) -> Column:
    """Aggregate to a struct of ``columns`` from the row with the highest ``order_by`` values.

    Nulls sort lowest. Unlike a ranking window, this is partially aggregated before the shuffle, so
    a hot key shuffles only one row per task.
    """
    return max_by(struct(*columns), struct(*order_by))
