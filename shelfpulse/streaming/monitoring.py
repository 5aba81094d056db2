"""Streaming jobs that monitor CDC topic health and drift in pricing requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.operators.distributions import count_values, compute_ecdf
from shelfpulse.operators.drift import drift_trend
from shelfpulse.operators.topic_health import compute_hourly_message_stats
from shelfpulse.schemas import PRICE_REQUESTS, TRAINING_BASELINE
from shelfpulse.sources.folders import stream_folder
from shelfpulse.sources.locations import Location, open_upsert_target, read_table
from shelfpulse.sources.tables import KeyedTable
from shelfpulse.sources.topics import read_change_stream
from shelfpulse.streaming.running import Pace, start_stateful_stream


def watch_topic_health(
    spark: SparkSession,
    topic: str,
    target: Location,
    state: str,
    start: str = "earliest",
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Upsert hourly counts of valid and malformed messages to detect a broken feed quickly."""
    target_table = open_upsert_target(spark, target, ["hour_start", "status"])
    counts = compute_hourly_message_stats(
        read_change_stream(spark, topic, state, start, pace.batch_size)
    )
    return start_stateful_stream(
        counts, lambda batch_df, _: target_table.merge(batch_df), state, pace
    )


def watch_request_drift(
    spark: SparkSession,
    requests: str,
    baseline: Location,
    target: Location,
    state: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Upsert the exact daily Wasserstein distance between request and training ``avg_quantity``.

    The baseline distribution is computed once at startup. Daily value counts are stored in a
    table, so each micro-batch recomputes drift only for the days it affects.
    """
    feature_cols = ["avg_quantity"]
    day_key = ["request_day"]
    baseline_df = read_table(spark, baseline, TRAINING_BASELINE)
    baseline_ecdf = compute_ecdf(count_values(baseline_df, feature_cols))
    counts_table = KeyedTable(spark, f"{state}/counts", [*day_key, "number"])
    target_table = open_upsert_target(spark, target, day_key)

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        counts_table.merge(batch_df)
        affected_counts = counts_table.read_matching(
            batch_df.select(day_key).distinct(), day_key
        )
        target_table.merge(
            drift_trend(baseline_ecdf, affected_counts, day_key).drop("column_name")
        )

    stream = stream_folder(spark, requests, PRICE_REQUESTS, pace.batch_size)
    request_features = stream.select(
        col("requested_at").cast("date").alias(*day_key), *feature_cols
    )
    daily_counts = count_values(
        request_features.dropna(subset=day_key), feature_cols, by=day_key
    )
    return start_stateful_stream(daily_counts, upsert_batch, state, pace)
