"""Append-only windowed demand for consumers that cannot handle updates.

Each window is emitted once, after it closes. A Spark watermark would close windows partway through
a backlog, whose micro-batches follow file or partition order rather than time. Instead, partial
aggregates are stored per batch and a custom watermark is held until the backlog is processed.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.functions.times import time_literal
from shelfpulse.operators.demand import (
    STATS_KEY,
    WINDOW,
    WINDOW_TOTALS,
    stats_from_totals,
    compute_window_totals,
)
from shelfpulse.operators.envelopes import (
    MESSAGE_ID,
    filter_ops,
    order_fields,
    unwrap_payload,
)
from shelfpulse.schemas import PRODUCT_STATS
from shelfpulse.sources import files
from shelfpulse.sources.folders import append_once
from shelfpulse.sources.locations import with_retries
from shelfpulse.sources.progress import record_time, read_recorded_times
from shelfpulse.sources.tables import KeyedTable
from shelfpulse.sources.topics import read_change_stream
from shelfpulse.sources.workspace import cached
from shelfpulse.streaming.running import Pace, start_stream

_FIELDS = ("product_id", "quantity")


def emit_closed_windows(
    spark: SparkSession,
    topic: str,
    output: str,
    set_aside: str,
    state: str,
    start: str = "earliest",
    delay: timedelta = timedelta(0),
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Append per-product stats for each arrival-time window once the watermark reaches its end.

    Every message, even a malformed one, advances the watermark, which lags by ``delay`` rounded up
    to whole windows. The initial backlog is processed before any window closes and before this
    function returns, so its order does not matter. Rejected inserts are written to ``set_aside``
    with a ``reason`` of ``no_product``, or ``late`` if their window has already closed. The output
    is partitioned by ``window_day``.
    """
    window_state = _WindowState(spark, output, set_aside, state, delay)
    messages = read_change_stream(spark, topic, state, start, pace.batch_size)
    insert_cols = order_fields(when(col("op") == "c", col("after")), _FIELDS)
    events = unwrap_payload(messages, after=_FIELDS).select(
        *MESSAGE_ID, "arrived_at", "op", *insert_cols
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        window_state.add(batch_df, batch_label)
        window_state.close()

    backlog_query = start_stream(events, window_state.add, state, Pace())
    backlog_query.awaitTermination()
    with_retries(window_state.close)
    return (
        start_stream(events, process_batch, state, pace)
        if pace.every
        else backlog_query
    )


class _WindowState:
    """Persisted partial aggregates per batch and window, plus the watermark history."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        set_aside: str,
        state: str,
        delay: timedelta,
    ):
        self._spark = spark
        self._output = output
        self._set_aside = set_aside
        self._delay = -(-delay // WINDOW) * WINDOW
        self._sums = KeyedTable(spark, f"{state}/sums", [*STATS_KEY, "batch"])
        self._closings = f"{state}/closed-until"
        watermarks = [
            datetime.min,
            datetime.min,
            *read_recorded_times(spark, self._closings),
        ]
        self._last_opening, self._closed_until = watermarks[-2:]
        files.make_folder(spark, output)

    def add(self, batch_df: DataFrame, batch_label: str) -> None:
        is_late = col("arrived_at") < time_literal(self._closed_until)
        reason = when(col("product_id").isNull(), "no_product").when(is_late, "late")
        with cached(batch_df):
            rejected_df = (
                filter_ops(batch_df)
                .withColumn("reason", reason)
                .dropna(subset="reason")
            )
            append_once(rejected_df.drop("op"), self._set_aside, batch_label)
            partial_totals = compute_window_totals(
                batch_df.filter(~is_late), "arrived_at"
            )
            self._sums.merge(partial_totals.withColumn("batch", lit(batch_label)))

    def close(self) -> None:
        """Persist the new watermark before publishing closed windows, so retries are idempotent."""
        self._publish()
        if not self._sums.exists():
            return
        latest_start = (
            self._sums.read_period(self._closed_until)
            .agg(F.max("window_start"))
            .first()[0]
        )
        if latest_start is not None and latest_start - self._closed_until > self._delay:
            record_time(self._spark, self._closings, latest_start - self._delay)
            self._last_opening, self._closed_until = (
                self._closed_until,
                latest_start - self._delay,
            )
            self._publish()

    def _publish(self) -> None:
        start = self._last_opening
        end = self._closed_until
        if start == end:
            return
        window_start = col("window_start")
        totals = (
            self._sums.read_period(start, end)
            .filter(
                (window_start >= time_literal(start))
                & (window_start < time_literal(end))
            )
            .dropna(subset="product_id")
            .groupBy(*STATS_KEY, "window_end")
            .agg(*(F.sum(name).alias(name) for name in WINDOW_TOTALS))
        )
        window_day = window_start.cast("date").alias("window_day")
        stats = stats_from_totals(totals).select(*PRODUCT_STATS.names, window_day)
        append_once(stats, self._output, f"until-{end:%Y%m%d-%H%M%S}", ["window_day"])
