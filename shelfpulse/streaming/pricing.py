"""Streaming pricing jobs. Each job loads the latest completed model once at startup."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.jobs.pricing import score_with_latest_model
from shelfpulse.jobs.training import EXPERIMENT, load_latest_model
from shelfpulse.operators.demand import (
    DEMAND_FEATURES,
    STATS_KEY,
    WINDOW,
    product_window_stats,
)
from shelfpulse.operators.envelopes import extract_inserted_orders
from shelfpulse.operators.pricing import (
    DECISION_COLUMNS,
    MAX_WINDOW_AGE,
    price_by_last_window,
    price_windows,
)
from shelfpulse.schemas import ID, PRICE_REQUESTS, PRODUCT_STATS, TIME, schema_of
from shelfpulse.sizing import broadcast_if_small, get_column_bounds
from shelfpulse.sources.folders import append_once, stream_folder
from shelfpulse.sources.locations import Location, open_upsert_target
from shelfpulse.sources.tables import KeyedTable
from shelfpulse.sources.topics import read_change_stream
from shelfpulse.streaming.running import Pace, start_stateful_stream, start_stream

PRODUCT_REQUESTS = schema_of(request_id=ID, product_id=ID, event_timestamp=TIME)


def answer_price_requests(
    spark: SparkSession,
    requests: str,
    store: str,
    output: str,
    rejects: str,
    state: str,
    experiment: str = EXPERIMENT,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Append a price decision for each valid request and route invalid requests to ``rejects``."""

    def write_batch(scored_df: DataFrame, batch_label: str) -> None:
        decisions = scored_df.filter("valid").select(
            "request_id", *DEMAND_FEATURES, *DECISION_COLUMNS
        )
        append_once(decisions, output, batch_label)
        append_once(
            scored_df.filter(~col("valid")).select(PRICE_REQUESTS.names),
            rejects,
            batch_label,
        )

    stream = stream_folder(spark, requests, PRICE_REQUESTS, pace.batch_size)
    return start_stream(
        score_with_latest_model(stream, store, experiment), write_batch, state, pace
    )


def keep_window_prices(
    spark: SparkSession,
    topic: str,
    store: str,
    target: Location,
    state: str,
    experiment: str = EXPERIMENT,
    start: str = "earliest",
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Compute a price decision per product and window directly from CDC messages.

    A window is repriced and upserted whenever it receives new orders.
    """
    model = load_latest_model(spark, store, experiment)
    target_table = open_upsert_target(spark, target, STATS_KEY)
    stats = _aggregate_live_windows(
        read_change_stream(spark, topic, state, start, pace.batch_size)
    )
    prices = price_windows(model, stats)
    return start_stateful_stream(
        prices, lambda batch_df, _: target_table.merge(batch_df), state, pace
    )


def price_from_live_demand(
    spark: SparkSession,
    topic: str,
    requests: str,
    store: str,
    target: Location,
    state: str,
    experiment: str = EXPERIMENT,
    start: str = "earliest",
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Price each (product, timestamp) request using the product's latest preceding window.

    Windows and requests are both stored in tables keyed by time. When a late order updates a
    window, potentially affected requests are repriced, so results do not depend on arrival order.
    """
    model = load_latest_model(spark, store, experiment)
    windows_table = KeyedTable(spark, f"{state}/windows", STATS_KEY)
    requests_table = KeyedTable(
        spark, f"{state}/requests", ["event_timestamp", "request_id"]
    )
    target_table = open_upsert_target(spark, target, ["request_id"])

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        updated_windows = batch_df.dropna(subset="window_start").select(
            PRODUCT_STATS.names
        )
        new_requests = (
            batch_df.dropna(subset="request_id")
            .select(PRODUCT_REQUESTS.names)
            .distinct()
        )
        windows_table.merge(updated_windows)
        pending_requests = (
            new_requests.unionByName(
                _find_affected_requests(updated_windows, requests_table)
            )
            if requests_table.exists()
            else new_requests
        )
        min_ts, max_ts = get_column_bounds(pending_requests, "event_timestamp") or (
            datetime.max,
            datetime.min,
        )
        min_ts -= min(MAX_WINDOW_AGE + WINDOW, min_ts - datetime.min)
        target_table.merge(
            price_by_last_window(
                model, pending_requests, windows_table.read_period(min_ts, max_ts)
            )
        )
        requests_table.merge(new_requests.dropna())

    stats = _aggregate_live_windows(
        read_change_stream(spark, topic, state, start, pace.batch_size)
    )
    request_stream = stream_folder(spark, requests, PRODUCT_REQUESTS, pace.batch_size)
    return start_stateful_stream(
        stats.unionByName(request_stream, allowMissingColumns=True),
        upsert_batch,
        state,
        pace,
    )


def _aggregate_live_windows(messages: DataFrame) -> DataFrame:
    return product_window_stats(
        extract_inserted_orders(messages).dropna(subset="product_id"), "arrived_at"
    )


def _find_affected_requests(
    windows: DataFrame, requests_table: KeyedTable
) -> DataFrame:
    """Return stored requests made up to a day after one of their product's ``windows`` ends."""
    min_ts, max_ts = get_column_bounds(windows, "window_end") or (
        datetime.max,
        datetime.min,
    )
    product_bounds = windows.groupBy("product_id").agg(
        F.min("window_end").alias("first"),
        (F.max("window_end") + lit(MAX_WINDOW_AGE)).alias("last"),
    )
    return (
        requests_table.read_period(
            min_ts, max_ts + min(MAX_WINDOW_AGE, datetime.max - max_ts)
        )
        .join(broadcast_if_small(product_bounds), "product_id")
        .filter(col("event_timestamp").between(col("first"), col("last")))
        .select(PRODUCT_REQUESTS.names)
    )
