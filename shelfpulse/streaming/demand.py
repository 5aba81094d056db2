"""Streaming jobs that maintain windowed demand tables from the CDC topic.

These jobs upsert a window whenever it receives new orders. They accept arbitrarily late data, so
they use no watermark and retain state for every window. For append-only output, see
``closed_windows`` and ``wall_clock``.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.functions.times import start_of_window
from shelfpulse.operators.demand import (
    STATS_KEY,
    WINDOW,
    product_window_stats,
    stats_from_totals,
    compute_window_totals,
)
from shelfpulse.operators.envelopes import extract_inserted_orders
from shelfpulse.schemas import PRODUCT_STATS
from shelfpulse.sources.folders import append_once
from shelfpulse.sources.locations import Location, open_upsert_target, read_table
from shelfpulse.sources.tables import DELETED, KeyedTable
from shelfpulse.sources.topics import read_change_stream
from shelfpulse.sources.workspace import checkpoint
from shelfpulse.streaming.running import Pace, start_stateful_stream, start_stream

ALLOWED_LATENESS = timedelta(minutes=10)

# Column order defines the sort order used to pick the earliest delivery of an insert.
_DELIVERY_COLUMNS = (
    "arrived_at",
    "msg_offset",
    "partition_no",
    "product_id",
    "quantity",
)


def keep_product_stats(
    spark: SparkSession,
    topic: str,
    target: Location,
    rejects: str,
    state: str,
    start: str = "earliest",
    avg: str = "truncate",
    initial: Location | None = None,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Upsert the average quantity of inserted orders per product and 10-second arrival window.

    Other operations and malformed messages are skipped. Windows with a null product have no valid
    key in ``target`` and are written to ``rejects``. A failed write is retried three times. If the
    target is a new folder, it is seeded from ``initial``.
    """
    table = open_upsert_target(spark, target, STATS_KEY)
    if initial is not None:
        if not isinstance(table, KeyedTable):
            raise ValueError(
                "A database table starts with its own rows and takes no initial ones"
            )
        table.start_with(read_table(spark, initial, PRODUCT_STATS))
    rejects_table = KeyedTable(spark, rejects, ["window_start"])

    def write_batch(stats: DataFrame, batch_label: str) -> None:
        table.merge(stats.filter(col("product_id").isNotNull()))
        rejects_table.merge(stats.filter(col("product_id").isNull()))

    orders = extract_inserted_orders(
        read_change_stream(spark, topic, state, start, pace.batch_size)
    )
    stats = product_window_stats(orders, "arrived_at", avg=avg).select(
        PRODUCT_STATS.names
    )
    return start_stateful_stream(stats, write_batch, state, pace)


def keep_stats_without_resends(
    spark: SparkSession,
    topic: str,
    target: str,
    state: str,
    start: str = "earliest",
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Maintain windowed demand, deduplicating redelivered inserts by ``order_id``.

    The delivery with the earliest arrival time is kept. If it is read after a later one, the later
    one must be retracted from its window, which a streaming aggregation cannot do. The earliest
    deliveries are therefore stored in state tables keyed by order and by time, and affected
    windows are recomputed from them.
    """
    by_order = KeyedTable(spark, f"{state}/by_order", ["order_id"])
    by_time = KeyedTable(
        spark, f"{state}/by_time", ["window_start", "partition_no", "msg_offset"]
    )
    table = KeyedTable(spark, target, STATS_KEY)

    def write_batch(orders: DataFrame, batch_label: str) -> None:
        candidates = checkpoint(_first_per_order(orders))
        if by_order.exists():
            by_order.finish_swaps()
            candidates = checkpoint(
                candidates.unionByName(by_order.read_matching(candidates)).distinct()
            )
        earliest_df = _first_per_order(candidates)
        changes = earliest_df.unionByName(
            candidates.exceptAll(earliest_df).withColumn(DELETED, lit(True)),
            allowMissingColumns=True,
        ).withColumn("window_start", start_of_window(col("arrived_at"), WINDOW))
        by_time.merge(changes)

        affected_keys = changes.select(*STATS_KEY).dropna().distinct()
        stats = product_window_stats(
            by_time.read_matching(affected_keys, STATS_KEY), "arrived_at"
        )
        updated_stats = affected_keys.join(stats, list(STATS_KEY), "left").select(
            stats.columns
        )
        table.merge(updated_stats.withColumn(DELETED, col("order_count").isNull()))
        # Merge this last so that an interrupted batch sees the same candidates on replay.
        by_order.merge(earliest_df)

    messages = read_change_stream(spark, topic, state, start, pace.batch_size)
    orders = extract_inserted_orders(messages, ["order_id", "product_id", "quantity"])
    return start_stream(orders.dropna(subset="order_id"), write_batch, state, pace)


def _first_per_order(deliveries: DataFrame) -> DataFrame:
    earliest_df = deliveries.groupBy("order_id").agg(
        F.min(struct(*_DELIVERY_COLUMNS)).alias("first")
    )
    return earliest_df.select("order_id", "first.*")


def keep_stats_by_order_time(
    spark: SparkSession,
    topic: str,
    target: Location,
    set_aside: str,
    state: str,
    start: str = "earliest",
    allowed_lateness: timedelta = ALLOWED_LATENESS,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Maintain windowed demand by event time, writing rejected orders to ``set_aside``.

    The rejection ``reason`` is ``no_product``, ``no_order_time``, or ``late`` if the order arrived
    more than ``allowed_lateness`` after its window ended. Lateness uses each order's own event and
    arrival times rather than a watermark, so results do not depend on batch boundaries.
    """
    table = open_upsert_target(spark, target, STATS_KEY)

    def write_batch(totals: DataFrame, batch_label: str) -> None:
        append_once(
            totals.filter(col("aside").isNotNull()).select("aside.*"),
            set_aside,
            batch_label,
        )
        table.merge(stats_from_totals(totals.filter(col("aside").isNull())))

    messages = read_change_stream(spark, topic, state, start, pace.batch_size)
    orders = extract_inserted_orders(
        messages, ["order_id", "product_id", "quantity", "order_timestamp"]
    )
    flagged_df = orders.withColumn("reason", _rejection_reason(allowed_lateness))
    # Each rejected order passes through the aggregation as its own group.
    is_valid = col("reason").isNull()
    grouping_cols = {
        "aside": when(~is_valid, struct(*flagged_df.columns)),
        "time": when(is_valid, col("order_timestamp")).otherwise(col("arrived_at")),
    }
    totals = compute_window_totals(
        flagged_df.withColumns(grouping_cols), "time", WINDOW, "aside"
    )
    return start_stateful_stream(totals, write_batch, state, pace)


def _rejection_reason(allowed_lateness: timedelta) -> Column:
    window_start = start_of_window(col("order_timestamp"), WINDOW)
    return (
        when(col("product_id").isNull(), "no_product")
        .when(window_start.isNull(), "no_order_time")
        .when(col("arrived_at") - window_start > lit(WINDOW + allowed_lateness), "late")
    )
