"""Batch and streaming queries for demand per product and 10-second window."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.jobs.stats import verify_stats
from shelfpulse.operators import demand
from shelfpulse.operators.changes import filter_order_changes
from shelfpulse.operators.envelopes import extract_inserted_orders
from shelfpulse.plans.shop import read_order_messages, path, read_shop_table
from shelfpulse.schemas import PRODUCT_STATS
from shelfpulse.sources.locations import read_table
from shelfpulse.sources.workspace import new_workspace
from shelfpulse.streaming.closed_windows import emit_closed_windows
from shelfpulse.streaming.demand import (
    keep_product_stats,
    keep_stats_by_order_time,
    keep_stats_without_resends,
)
from shelfpulse.streaming.wall_clock import emit_wall_clock_windows, stop_when_drained


def backfill_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product statistics from all inserts in the topic, windowed by arrival time."""
    orders = extract_inserted_orders(read_order_messages(spark, data_dir))
    return demand.product_window_stats(orders, "arrived_at")


def exact_average_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact and truncated averages and flag windows where their demand labels differ."""
    orders = extract_inserted_orders(read_order_messages(spark, data_dir))
    return demand.compare_averages(demand.compute_window_totals(orders, "arrived_at"))


def product_stats_by_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics by order time from the orders table, reflecting updates and deletes."""
    return demand.product_window_stats(
        read_shop_table(spark, data_dir, "source_orders"), "order_timestamp"
    )


def restate_stats_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order-time statistics inserted, updated or deleted by applying the change log."""
    changes = filter_order_changes(read_shop_table(spark, data_dir, "change_log"))
    return demand.restate_stats(
        read_shop_table(spark, data_dir, "source_orders"), changes
    )


def category_demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and high-demand windows by product category and hour of day."""
    stats = read_shop_table(spark, data_dir, "product_stats")
    products = read_shop_table(spark, data_dir, "products")
    return demand.demand_by_category_and_hour(stats, products)


def high_demand_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's high-demand streaks, which show how long a price increase lasts."""
    return demand.find_high_demand_streaks(
        read_shop_table(spark, data_dir, "product_stats")
    )


def reconcile_stats_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between stored statistics and the topic in their overlapping time range."""
    return verify_stats(
        spark, path(data_dir, "order_messages"), path(data_dir, "product_stats")
    )


def stream_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic and upsert the results into a copy of the statistics table."""
    workspace = new_workspace(spark, "product-stats")
    topic = path(data_dir, "order_messages")
    stats_path = f"{workspace}/stats"
    rejects_path = f"{workspace}/rejects"
    state_path = f"{workspace}/state"
    initial_path = path(data_dir, "product_stats")
    keep_product_stats(
        spark, topic, stats_path, rejects_path, state_path, initial=initial_path
    ).awaitTermination()
    return read_table(spark, stats_path)


def stream_stats_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming statistics over orders deduplicated by order ID."""
    workspace = new_workspace(spark, "stats-without-resends")
    topic = path(data_dir, "order_messages")
    keep_stats_without_resends(
        spark, topic, f"{workspace}/stats", f"{workspace}/state"
    ).awaitTermination()
    return read_table(spark, f"{workspace}/stats")


def stream_stats_by_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming statistics by order time, excluding orders over ten minutes late."""
    workspace = new_workspace(spark, "stats-by-order-time")
    topic = path(data_dir, "order_messages")
    stats_path = f"{workspace}/stats"
    query = keep_stats_by_order_time(
        spark, topic, stats_path, f"{workspace}/set_aside", f"{workspace}/state"
    )
    query.awaitTermination()
    return read_table(spark, stats_path)


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each window once, when the topic's latest arrival time reaches the window end."""
    workspace = new_workspace(spark, "closed-windows")
    topic = path(data_dir, "order_messages")
    windows_path = f"{workspace}/windows"
    quarantine_path = f"{workspace}/set_aside"
    state_path = f"{workspace}/state"
    emit_closed_windows(
        spark, topic, windows_path, quarantine_path, state_path
    ).awaitTermination()
    return read_table(spark, windows_path, PRODUCT_STATS)


def stream_stats_by_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the whole topic by processing time, blocking until the last window closes."""
    workspace = new_workspace(spark, "wall-clock-windows")
    topic = path(data_dir, "order_messages")
    windows_path = f"{workspace}/windows"
    rejects_path = f"{workspace}/rejects"
    state_path = f"{workspace}/state"
    stop_when_drained(
        emit_wall_clock_windows(
            spark, topic, windows_path, rejects_path, state_path, "earliest"
        )
    )
    return read_table(spark, windows_path, PRODUCT_STATS)
