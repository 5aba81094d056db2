"""Health metrics for a CDC topic: completeness, ordering, validity and freshness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
    percentile_approx,
)

from shelfpulse.functions.times import epoch_micros, epoch_millis, start_of_hour
from shelfpulse.operators.changes import LOGGED_OPS
from shelfpulse.operators.envelopes import (
    audit_changes,
    infer_field_types,
    filter_ops,
    unwrap_payload,
)
from shelfpulse.operators.ordered import max_before, with_running_aggregates
from shelfpulse.sources.workspace import checkpoint

LAG_PERCENTILES = (50, 95, 99)


def compute_partition_health(messages: DataFrame) -> DataFrame:
    """Count missing offsets and out-of-order messages per partition.

    A message is late if one at a lower offset has a later timestamp. The maximum lateness
    indicates how long a window must stay open.
    """
    offset = col("msg_offset")
    arrival = col("arrival")
    running_max_df = with_running_aggregates(
        messages.select(
            "partition_no", offset, epoch_micros(col("arrived_at")).alias("arrival")
        ),
        keys=["partition_no"],
        order_by=["msg_offset"],
        columns={
            "previous_offset": max_before(offset),
            "latest_arrival": max_before(arrival),
        },
    )
    offset_gap = coalesce(offset - col("previous_offset") - 1, lit(0))
    lateness = greatest(col("latest_arrival") - arrival, lit(0))
    return running_max_df.groupBy("partition_no").agg(
        count("*").alias("message_count"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        F.sum(offset_gap).alias("missing_offsets"),
        count_if(offset_gap > 0).alias("gap_count"),
        count_if(lateness > 0).alias("late_messages"),
        call_function("div", F.max(lateness), lit(1000)).alias("max_lateness_ms"),
    )


def compute_hourly_message_stats(messages: DataFrame) -> DataFrame:
    """Aggregate message count and size by hour and audit status, in batch or streaming mode."""
    value_bytes = coalesce(octet_length("msg_value"), lit(0))
    return (
        audit_changes(messages)
        .groupBy(start_of_hour(col("arrived_at")).alias("hour_start"), "status")
        .agg(count("*").alias("message_count"), F.sum(value_bytes).alias("value_bytes"))
    )


def compute_hourly_capture_lag(
    messages: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute hourly statistics of the lag from database commit to topic arrival, in milliseconds.

    Percentiles are estimated with a mergeable sketch whose rank error is at most ``rank_error``.
    """
    commit_ms = col("source.ts_ms")
    changes = filter_ops(unwrap_payload(messages, source=["ts_ms"]), LOGGED_OPS)
    lags = changes.filter(commit_ms >= 0).select(
        start_of_hour(col("arrived_at")).alias("hour_start"),
        (epoch_millis(col("arrived_at")) - commit_ms).alias("lag"),
    )
    percentiles = percentile_approx(
        "lag", [p / 100 for p in LAG_PERCENTILES], round(1 / rank_error)
    )
    return lags.groupBy("hour_start").agg(
        count("*").alias("message_count"),
        F.max("lag").alias("max_lag_ms"),
        *(percentiles[i].alias(f"p{p}_lag_ms") for i, p in enumerate(LAG_PERCENTILES)),
    )


def profile_daily_schema(messages: DataFrame) -> DataFrame:
    """Count after-images by day, field and JSON type, with first-seen and last-seen timestamps.

    This exposes schema drift (renamed, added or retyped fields) that the demand jobs would ignore
    or read as null.
    """
    day = col("arrived_at").cast("date").alias("message_day")
    counts = checkpoint(
        infer_field_types(messages)
        .groupBy(day, "field_name", "json_type")
        .agg(
            count("*").alias("message_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    # order_id is counted once per message, even when absent, so its counts sum to the daily total.
    by_day = counts.filter(col("field_name") == "order_id").groupBy("message_day")
    with_totals = counts.join(
        by_day.agg(F.sum("message_count").alias("messages")), "message_day"
    )
    share = (col("message_count") / col("messages")).alias("day_share")
    return with_totals.select(*counts.columns[:4], share, "first_seen", "last_seen")
