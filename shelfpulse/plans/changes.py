"""CDC queries that capture, decode, apply and validate order changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfpulse.functions.times import epoch_micros
from shelfpulse.jobs.topics import audit_topic
from shelfpulse.operators import changes, envelopes, topic_health
from shelfpulse.operators.features import get_latest_snapshot
from shelfpulse.plans.shop import read_order_messages, path, read_shop_table
from shelfpulse.sources.locations import read_table
from shelfpulse.sources.topics import replay_changes, topic_location
from shelfpulse.sources.workspace import new_workspace
from shelfpulse.streaming.capture import capture_changes, mirror_orders
from shelfpulse.streaming.monitoring import watch_topic_health


def capture_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the orders table and its change log to a topic and return the decoded messages."""
    workspace = new_workspace(spark, "capture")
    topics_dir = f"{workspace}/topics"
    source_paths = [path(data_dir, "source_orders")]
    log_path = path(data_dir, "change_log")
    capture_changes(
        spark, source_paths, log_path, topics_dir, f"{workspace}/state"
    ).awaitTermination()
    topic = topic_location(topics_dir, changes.ORDERS_TOPIC)
    return envelopes.decode_records(replay_changes(spark, topic)).select(
        "topic",
        "order_id",
        "tombstone",
        "lsn",
        "op",
        "product_id",
        "quantity",
        "total_amount",
        epoch_micros(col("order_timestamp")).alias("order_timestamp_us"),
    )


def audit_change_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit status, op, order ID and quantity of each message."""
    return audit_topic(spark, path(data_dir, "order_messages"))


def count_change_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by status and op, including malformed messages."""
    return envelopes.count_changes(
        envelopes.audit_changes(read_order_messages(spark, data_dir))
    )


def decode_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic into typed order events, covering all operation types."""
    return envelopes.decode_changes(read_order_messages(spark, data_dir))


def replay_orders_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current orders using only the topic."""
    return changes.replay_orders(read_order_messages(spark, data_dir))


def reconcile_topic_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that differ between the topic and the source table."""
    orders = read_shop_table(spark, data_dir, "source_orders")
    return changes.reconcile_orders(read_order_messages(spark, data_dir), orders)


def diff_order_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inserts, updates and deletes in the orders table since the latest bronze snapshot."""
    snapshot = get_latest_snapshot(read_shop_table(spark, data_dir, "bronze_orders"))
    return changes.diff_snapshots(
        snapshot, read_shop_table(spark, data_dir, "source_orders"), ["order_id"]
    )


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each order since the snapshot, with validity intervals."""
    order_changes = changes.filter_order_changes(
        read_shop_table(spark, data_dir, "change_log")
    )
    return changes.build_version_history(
        read_shop_table(spark, data_dir, "source_orders"), order_changes, "order_id"
    )


def merge_changes_into_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log into a replica of the orders table and return the replica."""
    workspace = new_workspace(spark, "mirror-orders")
    orders_path = path(data_dir, "source_orders")
    log_path = path(data_dir, "change_log")
    mirror_orders(
        spark, orders_path, log_path, f"{workspace}/orders", f"{workspace}/state"
    ).awaitTermination()
    return read_table(spark, f"{workspace}/orders")


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and out-of-order messages per partition."""
    return topic_health.compute_partition_health(
        read_shop_table(spark, data_dir, "order_messages")
    )


def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of the lag from commit to arrival."""
    return topic_health.compute_hourly_capture_lag(read_order_messages(spark, data_dir))


def track_message_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of the messages' after-images by day."""
    return topic_health.profile_daily_schema(read_order_messages(spark, data_dir))


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid messages per hour with a streaming query."""
    workspace = new_workspace(spark, "topic-health")
    topic = path(data_dir, "order_messages")
    watch_topic_health(
        spark, topic, f"{workspace}/health", f"{workspace}/state"
    ).awaitTermination()
    return read_table(spark, f"{workspace}/health")
