"""Pricing and price impact queries. Queries that need a model train and log one first."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.jobs.end_to_end import orders_to_prices
from shelfpulse.jobs.pricing import price_catalog, serve_prices
from shelfpulse.jobs.training import load_latest_model, train_model
from shelfpulse.operators.elasticity import estimate_price_elasticity
from shelfpulse.operators.pricing import (
    compute_confidence_calibration,
    compute_daily_uplift,
)
from shelfpulse.plans.shop import path, read_shop_table
from shelfpulse.sources.locations import read_table
from shelfpulse.sources.run_store import RunStore
from shelfpulse.sources.workspace import new_workspace
from shelfpulse.streaming.pricing import (
    answer_price_requests,
    keep_window_prices,
    price_from_live_demand,
)


def _create_store_with_model(
    spark: SparkSession, data_dir: str, history: DataFrame | None = None
) -> str:
    store_path = new_workspace(spark, "run-store")
    if history is not None:
        RunStore(spark, store_path).start_with(history)
    train_model(spark, path(data_dir, "product_stats"), store_path)
    return store_path


def serve_price_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pricing request with the latest finished run in the full run history."""
    store_path = _create_store_with_model(
        spark, data_dir, history=read_shop_table(spark, data_dir, "model_runs")
    )
    return serve_prices(spark, path(data_dir, "price_requests"), store_path)


def current_product_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product with the price multiplier for its latest window."""
    products_path = path(data_dir, "products")
    stats_path = path(data_dir, "product_stats")
    return price_catalog(
        spark, products_path, stats_path, _create_store_with_model(spark, data_dir)
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each predicted class's fixed confidence with its hit rate in the next window."""
    model = load_latest_model(spark, _create_store_with_model(spark, data_dir))
    return compute_confidence_calibration(
        model, read_shop_table(spark, data_dir, "product_stats")
    )


def price_uplift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count of orders that would have been marked up, and the revenue uplift."""
    model = load_latest_model(spark, _create_store_with_model(spark, data_dir))
    return compute_daily_uplift(
        model, read_shop_table(spark, data_dir, "source_orders")
    )


def estimate_price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per category from order quantities and unit prices paid."""
    orders = read_shop_table(spark, data_dir, "source_orders")
    products = read_shop_table(spark, data_dir, "products")
    return estimate_price_elasticity(orders, products)


def stream_price_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of pricing requests and return the price decisions."""
    workspace = new_workspace(spark, "price-requests")
    store_path = _create_store_with_model(spark, data_dir)
    requests_path = path(data_dir, "price_requests")
    decisions_path = f"{workspace}/decisions"
    rejects_path = f"{workspace}/rejects"
    checkpoint_path = f"{workspace}/state"
    query = answer_price_requests(
        spark, requests_path, store_path, decisions_path, rejects_path, checkpoint_path
    )
    query.awaitTermination()
    return read_table(spark, decisions_path)


def stream_orders_to_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire orders topic and return the price decision per product and window."""
    workspace = new_workspace(spark, "window-prices")
    store_path = _create_store_with_model(spark, data_dir)
    topic_path = path(data_dir, "order_messages")
    prices_path = f"{workspace}/prices"
    keep_window_prices(
        spark, topic_path, store_path, prices_path, f"{workspace}/state"
    ).awaitTermination()
    return read_table(spark, prices_path)


def stream_prices_from_live_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each streamed request using its product's latest demand window from the topic."""
    workspace = new_workspace(spark, "live-prices")
    store_path = _create_store_with_model(spark, data_dir)
    topic_path = path(data_dir, "order_messages")
    requests_path = path(data_dir, "feature_requests")
    decisions_path = f"{workspace}/answers"
    checkpoint_path = f"{workspace}/state"
    price_from_live_demand(
        spark, topic_path, requests_path, store_path, decisions_path, checkpoint_path
    ).awaitTermination()
    return read_table(spark, decisions_path)


def orders_to_prices_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run change data capture, aggregation, training and pricing in a new workspace."""
    orders_path = path(data_dir, "source_orders")
    change_log_path = path(data_dir, "change_log")
    return orders_to_prices(
        spark, orders_path, change_log_path, new_workspace(spark, "shop")
    ).drop("hour_of_day")
