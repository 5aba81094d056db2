"""Streaming jobs that update online feature tables and serve feature lookups."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.jobs.features import get_online_table
from shelfpulse.operators.changes import filter_order_changes
from shelfpulse.operators.features import (
    LIVE_ORDER_FEATURES,
    ORDER_FEATURES,
    FeatureView,
    validate_source,
    lookup_features,
    get_latest_features,
)
from shelfpulse.schemas import CHANGE_LOG, ID, ORDERS, schema_of
from shelfpulse.sizing import broadcast_if_small
from shelfpulse.sources.folders import append_once, stream_folder
from shelfpulse.sources.locations import Location, read_table
from shelfpulse.streaming.running import Pace, start_stream


def push_online_features(
    spark: SparkSession,
    initial: Location,
    log: str,
    online: str,
    state: str,
    view: FeatureView = LIVE_ORDER_FEATURES,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Upsert the order change log into an online table bootstrapped from the ``initial`` orders.

    The view may use the order columns and ``lsn``. By default, the record with the latest order
    time is served, with ties broken by the latest change. Keys never expire, so deletes are ignored.
    """
    online_table = get_online_table(spark, online, view)
    if not online_table.exists():
        orders = read_table(spark, initial, ORDERS).withColumn(
            "lsn", lit(None).cast("bigint")
        )
        online_table.merge(get_latest_features(orders, view))
    changes = filter_order_changes(
        stream_folder(spark, log, CHANGE_LOG, pace.batch_size)
    )
    return _start_upsert_stream(
        changes.filter(col("op") != "d"), online, view, None, state, pace
    )


def push_feature_rows(
    spark: SparkSession,
    source: str,
    online: str,
    state: str,
    start: datetime | None = None,
    view: FeatureView = ORDER_FEATURES,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Upsert new rows from a feature view's source directory into its online table.

    Events before ``start`` are skipped, e.g. when they are already materialized. The directory must
    already contain a file, whose schema is validated against the view and then fixed for the stream.
    """
    schema = spark.read.parquet(source).schema
    stream = validate_source(
        stream_folder(spark, source, schema, pace.batch_size), view
    )
    return _start_upsert_stream(stream, online, view, start, state, pace)


def _start_upsert_stream(
    stream: DataFrame,
    online: str,
    view: FeatureView,
    start: datetime | None,
    state: str,
    pace: Pace,
) -> StreamingQuery:
    online_table = get_online_table(stream.sparkSession, online, view)

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        online_table.merge(get_latest_features(batch_df, view, start))

    return start_stream(stream, upsert_batch, state, pace)


def answer_feature_requests(
    spark: SparkSession,
    requests: str,
    online: str,
    output: str,
    state: str,
    view: FeatureView = ORDER_FEATURES,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Append the current online features for each streamed request, with nulls for unknown keys.

    A request contains a ``request_id`` and the view's entity key. Each micro-batch reads the
    current online table, scanning only the key ranges that contain its keys.
    """
    online_table = get_online_table(spark, online, view)

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        keys = batch_df.select(view.entity).distinct()
        # For small batches, a broadcast semi-join avoids shuffling the full key ranges.
        features = online_table.read_near(keys).join(
            broadcast_if_small(keys), view.entity, "left_semi"
        )
        append_once(
            lookup_features(batch_df, features, view).drop("feature_timestamp"),
            output,
            batch_label,
        )

    schema = schema_of(request_id=ID).add(online_table.read().schema[view.entity])
    stream = stream_folder(spark, requests, schema, pace.batch_size)
    return start_stream(stream, write_batch, state, pace)
