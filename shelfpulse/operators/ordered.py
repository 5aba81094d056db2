"""Skew-resistant running sums, maxima and previous/next values within groups.

A window function sorts each group in a single task, which becomes a straggler on a hot key.
This module splits hot groups into slices. One window runs within each slice, a second runs over
the per-slice partial aggregates, and the two results are combined for each row.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from shelfpulse.functions.rows import null_safe_equal
from shelfpulse.operators.skew import HotGroups, find_hot_groups

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class RunningAggregate:
    """A window function that can be computed slice by slice.

    ``over`` applies it both to a slice's rows and to a group's partial aggregates. ``summary``
    computes a slice's partial aggregate, given the sort key. ``combine`` merges the result within
    a row's slice with the result from the other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def sum_before(value: Column) -> RunningAggregate:
    """Sum ``value`` over the group's preceding rows, defaulting to 0."""
    return RunningAggregate(
        value,
        over=lambda v, window: coalesce(
            F.sum(v).over(window.rowsBetween(*_PRECEDING_FRAME)), lit(0)
        ),
        summary=lambda sort_key: F.sum(value),
        combine=lambda local, cross_slice: coalesce(local + cross_slice, local),
    )


def group_sum(value: Column) -> RunningAggregate:
    """Sum ``value`` over the whole group."""
    return RunningAggregate(
        value,
        over=lambda v, window: F.sum(v).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=lambda sort_key: F.sum(value),
        combine=lambda local, cross_slice: coalesce(cross_slice, local),
    )


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum ``value`` over the group's preceding rows."""
    return RunningAggregate(
        value,
        over=lambda v, window: F.max(v).over(window.rowsBetween(*_PRECEDING_FRAME)),
        summary=lambda sort_key: F.max(value),
        combine=greatest,
    )


def last_before(value: Column) -> RunningAggregate:
    """Return the last non-null ``value`` in the group's preceding rows."""
    return RunningAggregate(
        value,
        over=lambda v, window: last(v, ignorenulls=True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
    )


def next_value(value: Column) -> RunningAggregate:
    """Return the next row's ``value``. The input may be null only in a group's first row."""
    return RunningAggregate(
        value,
        over=lambda v, window: lead(v).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: dict[str, RunningAggregate],
    hot: HotGroups | None = None,
    projection: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregate ``columns``, partitioned by ``keys``, sorted ascending, nulls first.

    Hot groups are detected eagerly unless ``hot`` is given. It may come from a cheaper table with
    a similar key distribution, and must be sliced on ``order_by`` or a prefix of it. Partial
    aggregates use ``projection`` if given: a narrower copy of ``df`` with the required columns.
    """
    if hot is None:
        hot = find_hot_groups(df, keys, order_by)
    if not hot:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {name: agg.over(agg.value, window) for name, agg in columns.items()}
        )

    sliced = hot.with_slice(df)
    local_window = Window.partitionBy("_task", *keys, "_slice").orderBy(*order_by)
    local = hot.deal_out(sliced).withColumns(
        {n: agg.over(agg.value, local_window) for n, agg in columns.items()}
    )

    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")
    cross_slice = (
        (sliced if projection is None else hot.with_slice(projection))
        .filter(hot.is_hot())
        .groupBy(*keys, "_slice")
        .agg(
            *(
                agg.summary(struct(*order_by)).alias(name)
                for name, agg in columns.items()
            )
        )
        .withColumns(
            {
                name: agg.over(col(name), cross_slice_window)
                for name, agg in columns.items()
            }
        )
    )
    combined = (
        agg.combine(col(f"own.{name}"), col(f"carried.{name}")).alias(name)
        for name, agg in columns.items()
    )
    # Safe to broadcast: one row per slice, at most 2 * MAX_SLICES regardless of table size.
    same_slice = null_safe_equal("own", "carried", [*keys, "_slice"])
    joined = local.alias("own").join(
        broadcast(cross_slice.alias("carried")), same_slice, "left"
    )
    return joined.select(*(f"own.{name}" for name in df.columns), *combined)
