"""Helpers for starting streaming queries with idempotent micro-batch writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfpulse.session import STATE_SETTINGS
from shelfpulse.sources.locations import with_retries
from shelfpulse.sources.workspace import cached

BatchWriter = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a streaming query.

    If ``every`` is set, e.g. to ``"5 seconds"``, the query runs until stopped. Otherwise it
    processes the available data and terminates. ``batch_size`` caps the files or Kafka messages per
    micro-batch. It defaults to a few seconds of work for the available cores, so a backlog is split
    across several batches.
    """

    every: str | None = None
    batch_size: int | None = None


def append_stream(
    stream: DataFrame, output_dir: str, state_dir: str, trigger_config: Pace
) -> StreamingQuery:
    """Append each row of ``stream`` to a Parquet directory exactly once using Spark's file sink."""
    return _start_query(
        stream.writeStream.format("parquet").option("path", output_dir),
        state_dir,
        trigger_config,
    )


def start_stream(
    stream: DataFrame, write_batch: BatchWriter, state_dir: str, trigger_config: Pace
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its label, retrying up to three times.

    The label is an idempotency key: it is stable across retries and replays after a restart, and
    unique across all batches and queries.
    """
    return _start_query(
        _build_batch_writer(stream, write_batch), state_dir, trigger_config
    )


def start_stateful_stream(
    stream: DataFrame,
    write_batch: BatchWriter,
    state_dir: str,
    trigger_config: Pace,
    mode: str = "update",
) -> StreamingQuery:
    """Like ``start_stream``, but for stateful queries. By default, only updated rows are emitted.

    State is stored off-heap in RocksDB unless the session configures another state store.
    """

    def materialize_and_write(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df) as cached_df:
            # State is only updated for evaluated partitions, and a replayed write may read nothing.
            cached_df.count()
            write_batch(cached_df, batch_label)

    conf = stream.sparkSession.conf
    unset_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, STATE_SETTINGS[key])
        return _start_query(
            _build_batch_writer(stream, materialize_and_write).outputMode(mode),
            state_dir,
            trigger_config,
        )
    finally:
        for key in unset_keys:
            conf.unset(key)


def _build_batch_writer(
    stream: DataFrame, write_batch: BatchWriter
) -> DataStreamWriter:
    def write_with_retries(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with_retries(lambda: write_batch(batch_df, f"{query_id}-{batch_id}"))

    return stream.writeStream.foreachBatch(write_with_retries)


def _start_query(
    writer: DataStreamWriter, state_dir: str, trigger_config: Pace
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
