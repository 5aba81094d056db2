"""Change data capture (CDC) jobs that publish order changes and apply them to downstream tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.functions.times import utc_now
from shelfpulse.operators.changes import (
    LOGGED_OPS,
    ORDERS_TABLE,
    TOPIC_PREFIX,
    filter_order_changes,
    route_changes,
    snapshot_changes,
)
from shelfpulse.operators.envelopes import (
    MESSAGE_ID,
    encode_envelope,
    filter_ops,
    extract_inserted_orders,
)
from shelfpulse.operators.keyed import get_latest_per_key
from shelfpulse.schemas import CHANGE_LOG, ORDERS
from shelfpulse.sizing import ensure_parallelism
from shelfpulse.sources.folders import stream_folder
from shelfpulse.sources.locations import Location, read_table
from shelfpulse.sources.tables import DELETED, KeyedTable
from shelfpulse.sources.topics import open_topic, read_change_stream, topic_location
from shelfpulse.streaming.running import Pace, append_stream, start_stateful_stream

DELIVERED_FIELDS = ("order_id", "product_id", "quantity", "total_amount")


def capture_changes(
    spark: SparkSession,
    sources: Sequence[Location],
    log: str,
    topics: str,
    state: str,
    tables: Sequence[str] = (ORDERS_TABLE,),
    prefix: str = TOPIC_PREFIX,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Publish order tables as CDC messages: an initial snapshot, then each logged change once.

    ``tables`` lists the tables to capture as ``schema.table``, and ``sources`` gives the snapshot
    source for each. Each table has its own topic, ``prefix.schema.table``, in the folder or Kafka
    cluster given by ``topics``.
    """
    topic_names = [f"{prefix}.{table}" for table in tables]
    sinks = {name: open_topic(topic_location(topics, name)) for name in topic_names}
    for table, source, sink in zip(tables, sources, sinks.values(), strict=True):
        if not sink.has_published(spark, state, "snapshot"):
            snapshot_df = ensure_parallelism(
                read_table(spark, source, ORDERS), "order_id"
            )
            routed_df = route_changes(
                snapshot_changes(snapshot_df, table, utc_now()), tables, prefix
            )
            sink.publish(encode_envelope(routed_df, ["order_id"]), state, "snapshot")

    def publish_batch(changes: DataFrame, batch_label: str) -> None:
        for name, sink in sinks.items():
            topic_changes = changes.filter(col("topic") == name)
            sink.publish(
                encode_envelope(topic_changes, ["order_id"]), state, batch_label
            )

    change_log = filter_ops(
        stream_folder(spark, log, CHANGE_LOG, pace.batch_size), LOGGED_OPS
    )
    deduplicated_df = route_changes(change_log, tables, prefix).dropDuplicates(["lsn"])
    return start_stateful_stream(deduplicated_df, publish_batch, state, pace)


def deliver_orders(
    spark: SparkSession,
    topic: str,
    output: str,
    state: str,
    start: str = "latest",
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Append newly inserted orders to a typed table.

    ``proc_time`` is the arrival time of the order's message.
    """
    messages = read_change_stream(spark, topic, state, start, pace.batch_size)
    orders = extract_inserted_orders(messages, DELIVERED_FIELDS).select(
        *MESSAGE_ID, *DELIVERED_FIELDS, col("arrived_at").alias("proc_time")
    )
    return append_stream(orders, output, state, pace)


def mirror_orders(
    spark: SparkSession,
    initial: Location,
    log: str,
    target: str,
    state: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Maintain a data lake replica of the orders table by merging the change log into it.

    The replica is seeded from ``initial``. The change with the highest LSN wins regardless of
    arrival order, and its LSN is stored in ``last_lsn``. Streaming state retains tombstones, so an
    older change cannot restore a deleted order.
    """
    table = KeyedTable(spark, target, ["order_id"])
    if not table.exists():
        orders = read_table(spark, initial, ORDERS)
        table.merge(orders.withColumn("last_lsn", lit(None).cast("bigint")))

    changes = filter_order_changes(
        stream_folder(spark, log, CHANGE_LOG, pace.batch_size)
    ).select(
        *ORDERS.names, col("lsn").alias("last_lsn"), (col("op") == "d").alias(DELETED)
    )
    # Repartition because Spark 4.1 fails to cache a batch that retains this aggregate's sort order.
    latest_changes = get_latest_per_key(changes, table.keys, ["last_lsn"]).repartition(
        "last_lsn"
    )
    return start_stateful_stream(
        latest_changes, lambda batch_df, _: table.merge(batch_df), state, pace
    )
