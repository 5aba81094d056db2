"""Demand per product and time window, and the features and label derived from it."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hour,
    lit,
    struct,
    try_divide,
    when,
    window,
    zeroifnull,
)

from shelfpulse.functions.numbers import exceeds, finite_or_null, truncated_mean
from shelfpulse.functions.rows import all_not_null
from shelfpulse.operators.keyed import get_latest_per_key
from shelfpulse.operators.ordered import max_before, with_running_aggregates
from shelfpulse.operators.skew import find_hot_groups
from shelfpulse.sizing import broadcast_if_small
from shelfpulse.sources.workspace import checkpoint

WINDOW = timedelta(seconds=10)
HIGH_DEMAND_THRESHOLD = 10
STATS_KEY = ("product_id", "window_start")
DEMAND_FEATURES = ("avg_quantity", "hour_of_day")
WINDOW_TOTALS = ("order_count", "quantity_count", "quantity_sum")


def tumbling_window(time_col: str, size: timedelta = WINDOW) -> Column:
    """Return the epoch-aligned, half-open ``window`` of ``size`` that contains ``time_col``."""
    return window(time_col, f"{size.total_seconds():f} seconds").alias("window")


def compute_window_totals(
    orders: DataFrame, time_col: str, size: timedelta = WINDOW, *group_cols: str
) -> DataFrame:
    """Count orders and sum their quantities per product and tumbling window of ``time_col``.

    Orders with a null timestamp are dropped, and those with a null product form their own group.
    ``group_cols`` are extra grouping keys. Unlike averages, totals are additive.
    """
    totals = orders.groupBy(
        "product_id", tumbling_window(time_col, size), *group_cols
    ).agg(
        count("*").alias("order_count"),
        count("quantity").alias("quantity_count"),
        F.sum("quantity").alias("quantity_sum"),
    )
    return totals.select(
        "product_id",
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        *WINDOW_TOTALS,
        *group_cols,
    )


def mean_quantity(avg: str = "truncate") -> Column:
    """Compute the mean from window totals: ``truncate`` (integer division) or ``exact``."""
    if avg == "truncate":
        return truncated_mean(col("quantity_sum"), col("quantity_count"))
    if avg == "exact":
        return try_divide("quantity_sum", "quantity_count")
    raise ValueError(f"avg must be 'truncate' or 'exact', not {avg!r}")


def stats_from_totals(totals: DataFrame, avg: str = "truncate") -> DataFrame:
    """Convert window totals to the statistics table schema, followed by ``order_count``."""
    average = mean_quantity(avg).alias("avg_quantity")
    return totals.select(
        "product_id", average, "window_start", "window_end", "order_count"
    )


def product_window_stats(
    orders: DataFrame, time_col: str, size: timedelta = WINDOW, avg: str = "truncate"
) -> DataFrame:
    """Compute the average quantity and order count per product and window of ``time_col``."""
    return stats_from_totals(compute_window_totals(orders, time_col, size), avg)


def compare_averages(totals: DataFrame) -> DataFrame:
    """Compare each window's exact and truncated averages, flagging high-demand label changes."""
    exact = mean_quantity("exact")
    truncated = mean_quantity("truncate")
    return totals.select(
        "product_id",
        "window_start",
        "window_end",
        exact.alias("exact_avg"),
        truncated.alias("truncated_avg"),
        (is_high_demand(exact) & ~is_high_demand(truncated)).alias("label_changes"),
    )


def restate_stats(
    orders: DataFrame, changes: DataFrame, size: timedelta = WINDOW
) -> DataFrame:
    """Return the order-time statistics to ``insert``, ``update`` or ``delete`` after ``changes``.

    A changed order is subtracted from its old window and added to its new one. Only the affected
    windows are re-aggregated.
    """

    def aggregate_orders(df: DataFrame) -> DataFrame:
        valid_orders = df.filter(all_not_null("product_id", "quantity"))
        return compute_window_totals(valid_orders, "order_timestamp", size)

    changes = changes.select("lsn", "op", *orders.columns)
    latest_changes = get_latest_per_key(changes, ["order_id"], ["lsn"])
    added_totals = aggregate_orders(latest_changes.filter(col("op") != "d"))
    changed_ids = broadcast_if_small(changes.select("order_id").distinct())
    retracted_totals = aggregate_orders(
        orders.join(changed_ids, "order_id", "left_semi")
    )
    deltas = checkpoint(
        added_totals.unionByName(negate_totals(retracted_totals))
        .groupBy(*STATS_KEY)
        .agg(
            F.sum("quantity_sum").alias("sum_shift"),
            F.sum("quantity_count").alias("count_shift"),
        )
    )
    affected_keys = broadcast_if_small(deltas.select(*STATS_KEY))
    affected_totals = aggregate_orders(orders).join(
        affected_keys, list(STATS_KEY), "left_semi"
    )

    old_avg = mean_quantity()
    new_avg = truncated_mean(
        zeroifnull("quantity_sum") + col("sum_shift"),
        zeroifnull("quantity_count") + col("count_shift"),
    )
    action = (
        when(old_avg.isNull(), "insert")
        .when(new_avg.isNull(), "delete")
        .otherwise("update")
    )
    return (
        deltas.join(affected_totals, list(STATS_KEY), "left")
        .filter(~old_avg.eqNullSafe(new_avg))
        .select(
            *STATS_KEY,
            action.alias("action"),
            old_avg.alias("old_avg_quantity"),
            new_avg.alias("new_avg_quantity"),
        )
    )


def negate_totals(totals: DataFrame) -> DataFrame:
    """Negate window totals so they act as retractions when summed with other totals."""
    return totals.withColumns({name: -col(name) for name in WINDOW_TOTALS})


def reconcile_stats(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the windows that are ``missing``, ``surplus`` or ``wrong`` in stored statistics."""
    average = struct("avg_quantity")
    joined = stored.select(*STATS_KEY, average.alias("stored")).join(
        recomputed.select(*STATS_KEY, average.alias("recomputed")),
        list(STATS_KEY),
        "full",
    )
    mismatch_type = (
        when(col("stored").isNull(), "missing")
        .when(col("recomputed").isNull(), "surplus")
        .when(col("stored") != col("recomputed"), "wrong")
    )
    return joined.filter(mismatch_type.isNotNull()).select(
        *STATS_KEY,
        mismatch_type.alias("problem"),
        col("stored.avg_quantity").alias("stored_avg"),
        col("recomputed.avg_quantity").alias("recomputed_avg"),
    )


def is_high_demand(average: Column, threshold: float = HIGH_DEMAND_THRESHOLD) -> Column:
    """Check whether an average quantity exceeds the high-demand threshold. False for null."""
    return exceeds(average, threshold)


def demand_features(stats: DataFrame) -> DataFrame:
    """Select the statistics key and the model features: average quantity and hour of day."""
    return stats.select(
        *STATS_KEY, "avg_quantity", hour("window_start").alias("hour_of_day")
    )


def label_demand(df: DataFrame, threshold: float = HIGH_DEMAND_THRESHOLD) -> DataFrame:
    """Add ``high_demand``: 1 where ``avg_quantity`` is strictly above ``threshold``, else 0."""
    label = is_high_demand(col("avg_quantity"), threshold)
    return df.withColumn("high_demand", label.cast("int"))


def label_next_window(stats: DataFrame, size: timedelta = WINDOW) -> DataFrame:
    """Label demand features with ``high_demand`` from the product's next consecutive window.

    Rows are kept only if that window exists and both averages are finite.
    """
    finite_stats = stats.filter(finite_or_null(col("avg_quantity")).isNotNull())
    next_labels = label_demand(finite_stats).select(
        "product_id",
        (col("window_start") - lit(size)).alias("window_start"),
        "high_demand",
    )
    return demand_features(finite_stats).join(next_labels, list(STATS_KEY))


def find_high_demand_streaks(stats: DataFrame, size: timedelta = WINDOW) -> DataFrame:
    """Find each product's streaks of consecutive high-demand windows, with their peak average."""
    start = col("window_start")
    keys = ["product_id"]
    order_by = ["window_start"]
    high_demand = stats.filter(is_high_demand(col("avg_quantity"))).select(
        *STATS_KEY, "avg_quantity"
    )
    hot_groups = find_hot_groups(high_demand, keys, order_by)
    with_previous = with_running_aggregates(
        high_demand, keys, order_by, {"previous": max_before(start)}, hot_groups
    )
    is_consecutive = start <= col("previous") + lit(size)
    streak_start = when(is_consecutive, None).otherwise(start)
    with_streaks = with_running_aggregates(
        with_previous,
        keys,
        order_by,
        {"last_opening": max_before(streak_start)},
        hot_groups,
    )
    return with_streaks.groupBy(
        *keys, coalesce(streak_start, "last_opening").alias("spell_start")
    ).agg(
        (F.max(start) + lit(size)).alias("spell_end"),
        count("*").alias("window_count"),
        F.max("avg_quantity").alias("peak_avg_quantity"),
    )


def demand_by_category_and_hour(stats: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate average demand and high-demand frequency per product category and hour of day.

    Pre-aggregating to at most 24 rows per product keeps the join small, avoids skew, and turns
    the distinct product count into a plain count.
    """
    average = finite_or_null(col("avg_quantity"))
    per_product = (
        label_demand(demand_features(stats))
        .groupBy("product_id", "hour_of_day")
        .agg(
            count("*").alias("windows"),
            F.sum("high_demand").alias("high_windows"),
            count(average).alias("averages"),
            F.sum(average).alias("sum_of_averages"),
        )
    )
    return (
        per_product.join(products, "product_id", "left")
        .groupBy("category", "hour_of_day")
        .agg(
            F.sum("windows").alias("window_count"),
            count("*").alias("product_count"),
            try_divide(F.sum("sum_of_averages"), F.sum("averages")).alias(
                "mean_avg_quantity"
            ),
            F.sum("high_windows").alias("high_demand_windows"),
            (F.sum("high_windows") / F.sum("windows")).alias("high_demand_share"),
        )
    )
