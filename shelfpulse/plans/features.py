"""Queries for bronze order snapshots and the features served from them."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.jobs.features import (
    historical_features,
    materialize_features,
    materialize_new_loads,
    read_feature_source,
    refresh_features,
    retrieve_features,
    snapshot_orders,
)
from shelfpulse.operators import features
from shelfpulse.operators.features import (
    LAST_ORDER_OF_PRODUCT,
    ORDER_FEATURES,
    FeatureView,
)
from shelfpulse.plans.loading import LOAD_TIME
from shelfpulse.plans.shop import path, read_shop_table
from shelfpulse.sources.locations import materialize_parquet, read_table
from shelfpulse.sources.workspace import new_workspace
from shelfpulse.streaming.features import (
    answer_feature_requests,
    push_feature_rows,
    push_online_features,
)

RECENT_RANGE = (datetime(2025, 3, 3), datetime(2025, 3, 8))
BACKFILL_RANGE = (datetime(2025, 2, 1), datetime(2025, 3, 3))
STREAMED_FROM = datetime(2025, 3, 1)

# Two example user-defined feature views, keyed by source table.
DECLARED_VIEWS = {
    "product_stats": FeatureView(
        name="demand",
        entity="product_id",
        event_time="window_end",
        created_time="window_start",
        ttl=timedelta(hours=6),
        fields={"avg_quantity": "float"},
    ),
    "bronze_orders": FeatureView(
        name="order",
        entity="order_id",
        event_time="order_timestamp",
        created_time="_loaded_at",
        ttl=timedelta(hours=24),
        fields={"quantity": "int"},
    ),
}


def _read_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feature_source(spark, path(data_dir, "bronze_orders"))


def _build_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.get_latest_features(_read_source(spark, data_dir), ORDER_FEATURES)


def snapshot_orders_to_bronze(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Seed a lake with the existing bronze snapshots, then overwrite them with a new snapshot."""
    lake_path = new_workspace(spark, "lake")
    materialize_parquet(read_shop_table(spark, data_dir, "bronze_orders"), lake_path)
    return snapshot_orders(spark, path(data_dir, "source_orders"), lake_path, load_time)


def latest_order_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last-loaded revision per order and event time, cast to the view's types."""
    return features.get_latest_revisions(_read_source(spark, data_dir), ORDER_FEATURES)


def historical_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time order features for each request."""
    requests_path = path(data_dir, "feature_requests")
    source_path = path(data_dir, "bronze_orders")
    return historical_features(spark, requests_path, source_path, ORDER_FEATURES)


def product_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product's latest order as of each request, with a one-day lookback."""
    requests_path = path(data_dir, "feature_requests")
    source_path = path(data_dir, "bronze_orders")
    return historical_features(spark, requests_path, source_path, LAST_ORDER_OF_PRODUCT)


def feature_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order feature lookup hits and misses per day, with misses broken down by reason."""
    requests = read_shop_table(spark, data_dir, "feature_requests")
    source = _read_source(spark, data_dir)
    return features.compute_feature_coverage(
        requests, source, ORDER_FEATURES, request_id="request_id"
    )


def materialize_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize features for recent orders, backfill older ones and return the online table."""
    online_path = new_workspace(spark, "online")
    source_path = path(data_dir, "bronze_orders")
    materialize_features(spark, source_path, online_path, *RECENT_RANGE)
    return materialize_features(spark, source_path, online_path, *BACKFILL_RANGE)


def materialize_features_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one incremental materialization per bronze load and return the online table."""
    online_path = new_workspace(spark, "online")
    return materialize_new_loads(spark, path(data_dir, "bronze_orders"), online_path)


def refresh_features_from_source(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Merge a new snapshot into the online table and return the table with its changes marked."""
    workspace = new_workspace(spark, "refresh-features")
    lake_path = f"{workspace}/lake"
    online_path = f"{workspace}/online"
    materialize_features(spark, path(data_dir, "bronze_orders"), online_path)
    return refresh_features(
        spark, path(data_dir, "source_orders"), lake_path, online_path, load_time
    )


def lookup_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current order features for each request."""
    requests = read_shop_table(spark, data_dir, "feature_requests").select(
        "request_id", "order_id"
    )
    online_features = _build_online_features(spark, data_dir)
    return features.lookup_features(
        requests, online_features, ORDER_FEATURES, "request_id"
    )


def stream_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of requests from a materialized online table and return the responses."""
    workspace = new_workspace(spark, "feature-lookup")
    requests_path = path(data_dir, "feature_requests")
    online_path = f"{workspace}/online"
    responses_path = f"{workspace}/answers"
    materialize_features(spark, path(data_dir, "bronze_orders"), online_path)
    answer_feature_requests(
        spark, requests_path, online_path, responses_path, f"{workspace}/state"
    ).awaitTermination()
    return read_table(spark, responses_path)


def stream_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the online table from the current orders, then stream the change log into it."""
    workspace = new_workspace(spark, "live-features")
    orders_path = path(data_dir, "source_orders")
    log_path = path(data_dir, "change_log")
    push_online_features(
        spark, orders_path, log_path, f"{workspace}/online", f"{workspace}/state"
    ).awaitTermination()
    return read_table(spark, f"{workspace}/online")


def serve_declared_feature_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and stream both views, then return each request's online and historical features."""
    workspace = new_workspace(spark, "declared-views")
    views = list(DECLARED_VIEWS.values())
    source_paths = [path(data_dir, name) for name in DECLARED_VIEWS]
    online_paths = [f"{workspace}/{view.name}" for view in views]
    for view, source_path, online_path in zip(views, source_paths, online_paths):
        materialize_features(
            spark,
            source_path,
            online_path,
            None,
            STREAMED_FROM - datetime.resolution,
            view,
        )
        state_path = f"{online_path}_state"
        push_feature_rows(
            spark, source_path, online_path, state_path, STREAMED_FROM, view
        ).awaitTermination()
    return retrieve_features(
        spark, path(data_dir, "feature_requests"), views, source_paths, online_paths
    )


def stale_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose online features no longer match the orders table."""
    orders = read_shop_table(spark, data_dir, "source_orders")
    return features.find_stale_features(
        _build_online_features(spark, data_dir), orders, ORDER_FEATURES
    )


def request_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pricing request's average quantity with the stored value as of request time."""
    requests = read_shop_table(spark, data_dir, "price_requests")
    return features.compute_serving_skew(
        requests, read_shop_table(spark, data_dir, "product_stats")
    )
