"""Demand aggregation over processing-time windows. Each window is written once, when it closes.

A watermark only advances when rows arrive, so a heartbeat row (tick) is added to every micro-batch
to close windows on time even while the topic is idle. These jobs run until stopped, with a default
trigger interval of one second.
"""

import math
import time
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, when
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.functions.literals import create_literal_df
from shelfpulse.functions.times import timestamp_to_ntz, ntz_to_timestamp
from shelfpulse.operators.demand import STATS_KEY, WINDOW, product_window_stats
from shelfpulse.operators.envelopes import extract_inserted_orders
from shelfpulse.schemas import ID, INT, PRODUCT_STATS, TIME, schema_of
from shelfpulse.sources import files
from shelfpulse.sources.folders import append_once
from shelfpulse.sources.locations import Location, open_upsert_target
from shelfpulse.sources.tables import KeyedTable
from shelfpulse.sources.topics import read_change_stream
from shelfpulse.streaming.running import BatchWriter, Pace, start_stateful_stream

JOURNAL = schema_of(
    partition_no=ID, msg_offset=ID, product_id=ID, quantity=INT, proc_time=TIME
)

_TICK = "1 second"


def with_processing_time(stream: DataFrame, time_col: str | None = None) -> DataFrame:
    """Add a ``proc_time`` column from ``time_col``, defaulting to the current processing time.

    Spark fixes the processing time once per micro-batch and reuses it when the batch is replayed.
    """
    proc_time = (
        current_timestamp() if time_col is None else ntz_to_timestamp(col(time_col))
    )
    return stream.withColumn("proc_time", proc_time)


def stream_window_stats(orders: DataFrame, size: timedelta = WINDOW) -> DataFrame:
    """Aggregate orders by product and processing-time window, keeping state only for open windows."""
    heartbeats = orders.sparkSession.readStream.format("rate-micro-batch")
    heartbeats = heartbeats.load(rowsPerBatch=1, numPartitions=1).select(
        lit(True).alias("is_tick")
    )
    events = orders.withColumn("is_tick", lit(False)).unionByName(
        heartbeats, allowMissingColumns=True
    )
    watermarked_events = with_processing_time(events).withWatermark(
        "proc_time", "0 seconds"
    )
    # No heartbeat is that old; the time condition prevents predicate pushdown past the watermark.
    order_events = watermarked_events.filter(
        "NOT is_tick OR proc_time < timestamp_seconds(0)"
    )
    window_bounds = {
        name: timestamp_to_ntz(col(name)) for name in ("window_start", "window_end")
    }
    stats = product_window_stats(order_events, "proc_time", size)
    return stats.withColumns(window_bounds).select(PRODUCT_STATS.names)


def keep_live_stats(
    spark: SparkSession,
    topic: str,
    target: Location,
    rejects: str,
    state: str,
    start: str = "latest",
    journal: str | None = None,
    size: timedelta = WINDOW,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Upsert each product's average quantity into a table as each processing-time window closes.

    Failed writes are retried three times, and windows with a null product ID go to ``rejects``.
    Processing times cannot be recomputed, so set ``journal`` to record them for each insert.
    """
    target_table = open_upsert_target(spark, target, STATS_KEY)
    if isinstance(target_table, KeyedTable):
        target_table.start_with(create_literal_df(spark, [], PRODUCT_STATS))

    def upsert_windows(windows: DataFrame, batch_label: str) -> None:
        target_table.merge(windows)

    orders = extract_inserted_orders(
        read_change_stream(spark, topic, state, start, pace.batch_size)
    )
    return _start_processing_time_stream(
        orders, size, upsert_windows, rejects, journal, state, pace
    )


def emit_wall_clock_windows(
    spark: SparkSession,
    topic: str,
    output: str,
    rejects: str,
    state: str,
    start: str = "latest",
    size: timedelta = WINDOW,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Append each product's processing-time window as it closes, partitioned by ``window_day``.

    Windows with a null product ID go to ``rejects``.
    """

    def append_windows(windows: DataFrame, batch_label: str) -> None:
        windows_with_day = windows.withColumn(
            "window_day", col("window_start").cast("date")
        )
        append_once(windows_with_day, output, batch_label, ["window_day"])

    files.make_folder(spark, output)
    orders = extract_inserted_orders(
        read_change_stream(spark, topic, state, start, pace.batch_size)
    )
    return _start_processing_time_stream(
        orders, size, append_windows, rejects, None, state, pace
    )


def _start_processing_time_stream(
    orders: DataFrame,
    size: timedelta,
    write_windows: BatchWriter,
    rejects: str,
    journal: str | None,
    state: str,
    pace: Pace,
) -> StreamingQuery:
    """Write all sinks from a single query so they share batch timestamps and source offsets."""
    sink_col = when(col("product_id").isNull(), "rejects").otherwise("windows")
    stream = stream_window_stats(orders, size).withColumn("output", sink_col)
    if journal:
        timestamped_orders = with_processing_time(orders).withColumn(
            "proc_time", timestamp_to_ntz(col("proc_time"))
        )
        journal_entries = timestamped_orders.select(
            *JOURNAL.names, lit("journal").alias("output")
        )
        stream = stream.unionByName(journal_entries, allowMissingColumns=True)
    for folder in filter(None, (rejects, journal)):
        files.make_folder(orders.sparkSession, folder)

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        for (sink_name,) in batch_df.select("output").distinct().collect():
            sink_df = batch_df.filter(col("output") == sink_name)
            if sink_name == "windows":
                write_windows(sink_df.select(PRODUCT_STATS.names), batch_label)
            elif sink_name == "rejects":
                append_once(sink_df.select(PRODUCT_STATS.names), rejects, batch_label)
            else:
                append_once(sink_df.select(JOURNAL.names), journal, batch_label)

    return start_stateful_stream(
        stream, write_batch, state, Pace(pace.every or _TICK), mode="append"
    )


def stop_when_drained(query: StreamingQuery, size: timedelta = WINDOW) -> None:
    """Stop a processing-time query once its topic is idle and all consumed data is written."""

    def get_event_time_seconds(progress, metric: str) -> float:
        return datetime.fromisoformat(
            progress.eventTime.get(metric, "1970-01-01T00Z")
        ).timestamp()

    window_seconds = size.total_seconds()
    last_read_time = time.time()
    try:
        while not query.awaitTermination(0.1):
            recent_progress = query.recentProgress
            progress_with_input = [
                p
                for p in recent_progress
                if p.sources[0].startOffset != p.sources[0].endOffset
            ]
            last_read_time = max(
                [
                    last_read_time,
                    *(
                        get_event_time_seconds(progress, "max")
                        for progress in progress_with_input
                    ),
                ]
            )
            last_window_end = (
                math.floor(last_read_time / window_seconds) + 1
            ) * window_seconds
            if (
                recent_progress
                and get_event_time_seconds(recent_progress[-1], "watermark")
                >= last_window_end
            ):
                return
    finally:
        query.stop()
