"""Jobs that snapshot orders to the data lake, materialize online tables and retrieve features."""

from collections import Counter
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from shelfpulse.functions.rows import null_safe_equal
from shelfpulse.functions.times import time_literal
from shelfpulse.operators.features import (
    ORDER_FEATURES,
    FeatureView,
    validate_source,
    lookup_features,
    get_latest_features,
    point_in_time_join,
    stage_orders,
)
from shelfpulse.operators.ordered import max_before, with_running_aggregates
from shelfpulse.schemas import BRONZE_ORDERS, ORDERS
from shelfpulse.sizing import broadcast_if_small, get_column_bounds
from shelfpulse.sources.locations import Location, materialize_parquet, read_table
from shelfpulse.sources.progress import record_time, read_recorded_times
from shelfpulse.sources.tables import KeyedTable
from shelfpulse.sources.workspace import checkpoint


def snapshot_orders(
    spark: SparkSession, source: Location, lake: str, load_time: datetime | None = None
) -> DataFrame:
    """Overwrite the lake's orders with a full snapshot stamped with a single load time.

    The snapshot is plain Parquet partitioned by order date. Returns the written snapshot.
    """
    view = ORDER_FEATURES
    staged_df = stage_orders(read_table(spark, source, ORDERS), load_time)
    snapshot_df = staged_df.withColumn(
        view.event_day, col(view.event_time).cast("date")
    )
    materialize_parquet(snapshot_df, lake, partition_by=[view.event_day])
    return read_table(spark, lake, BRONZE_ORDERS)


def read_feature_source(
    spark: SparkSession, source: Location, view: FeatureView = ORDER_FEATURES
) -> DataFrame:
    """Read a feature view's source and validate its schema against the view."""
    return validate_source(read_table(spark, source), view)


def historical_features(
    spark: SparkSession,
    requests: Location,
    source: Location,
    view: FeatureView = ORDER_FEATURES,
) -> DataFrame:
    """Return one row per request with its entity's features as of the request timestamp."""
    return point_in_time_join(
        read_table(spark, requests).select(
            "request_id", view.entity, "event_timestamp"
        ),
        read_feature_source(spark, source, view),
        view,
        request_id="request_id",
    )


def retrieve_features(
    spark: SparkSession,
    requests: Location,
    views: Sequence[FeatureView],
    sources: Sequence[Location],
    online_tables: Sequence[str],
) -> DataFrame:
    """Return one row per request with online and point-in-time features from multiple views.

    Each view adds ``online_<view>_time`` and ``online_<field>``, plus matching ``past_`` columns as
    of the request timestamp. Field names shared by multiple views become ``<view>_<field>``.
    """
    requests_df = read_table(spark, requests)
    field_counts = Counter(field for view in views for field in view.fields)

    def prefix_columns(
        features_df: DataFrame, view: FeatureView, prefix: str
    ) -> DataFrame:
        aliases = {"feature_timestamp": f"{view.name}_time"}
        aliases |= {
            name: name if field_counts[name] == 1 else f"{view.name}_{name}"
            for name in view.fields
        }
        renamed_columns = (
            col(old).alias(f"{prefix}_{new}") for old, new in aliases.items()
        )
        return features_df.select("request_id", *renamed_columns)

    online_dfs, historical_dfs = [], []
    for view, source, online in zip(views, sources, online_tables, strict=True):
        keys_df = requests_df.select("request_id", view.entity)
        stored_df = read_table(spark, online)
        online_dfs.append(
            prefix_columns(
                lookup_features(keys_df, stored_df, view, "request_id"), view, "online"
            )
        )
        historical_dfs.append(
            prefix_columns(
                historical_features(spark, requests, source, view), view, "past"
            )
        )
    return reduce(
        lambda left, right: left.join(right, "request_id"), online_dfs + historical_dfs
    )


def get_online_table(
    spark: SparkSession, location: str, view: FeatureView = ORDER_FEATURES
) -> KeyedTable:
    """Return a feature view's online table, where older rows never overwrite newer ones."""
    return KeyedTable(spark, location, [view.entity], newest_by=view.times)


def materialize_features(
    spark: SparkSession,
    source: Location,
    online: str,
    start: datetime | None = None,
    end: datetime | None = None,
    view: FeatureView = ORDER_FEATURES,
) -> DataFrame:
    """Upsert each entity's latest features between ``start`` and ``end`` into the online table.

    Runs are idempotent and can execute in any order. Returns the updated online table.
    """
    table = get_online_table(spark, online, view)
    table.merge(
        get_latest_features(read_feature_source(spark, source, view), view, start, end)
    )
    return table.read()


def materialize_new_loads(
    spark: SparkSession,
    source: Location,
    online: str,
    view: FeatureView = ORDER_FEATURES,
) -> DataFrame:
    """Incrementally update the online table from lake loads added since the last run.

    Each load contributes rows with an event time between the previous load time and its own. Later
    loads therefore contribute later rows, so merging them in one pass is equivalent to one run per
    load. The high-water mark is recorded after the merge, so an interrupted run is safe to retry.
    Returns the updated online table.
    """
    table = get_online_table(spark, online, view)
    progress_path = f"{online}/_materialized_until"
    high_water_mark = time_literal(
        max(read_recorded_times(spark, progress_path), default=datetime.min)
    )
    load_time = col(view.created_time)
    new_rows_df = read_feature_source(spark, source, view).filter(
        load_time > high_water_mark
    )
    loads_df = checkpoint(new_rows_df.select(load_time).distinct())
    intervals_df = with_running_aggregates(
        loads_df, [], [view.created_time], {"_previous": max_before(load_time)}
    )
    in_interval = col(view.event_time).between(
        coalesce("_previous", high_water_mark), load_time
    )
    updates_df = new_rows_df.join(
        broadcast_if_small(intervals_df), view.created_time
    ).filter(in_interval)
    table.merge(get_latest_features(updates_df, view))
    if bounds := get_column_bounds(loads_df, view.created_time):
        record_time(spark, progress_path, bounds[1])
    return table.read()


def refresh_features(
    spark: SparkSession,
    source: Location,
    lake: str,
    online: str,
    load_time: datetime | None = None,
) -> DataFrame:
    """Snapshot the orders table to the lake, then upsert that snapshot into the online table.

    Returns the online table with an ``action`` column: inserted, replaced or kept.
    """
    view = ORDER_FEATURES
    table = get_online_table(spark, online, view)
    before_df = (
        checkpoint(table.read().select(view.entity, *view.times))
        if table.exists()
        else None
    )
    snapshot_orders(spark, source, lake, load_time)
    after_df = materialize_features(spark, lake, online, view=view)
    if before_df is None:
        before_df = after_df.filter(lit(False))

    previous_times_df = before_df.select(
        view.entity, struct(*view.times).alias("before")
    )
    action = (
        when(col("before").isNull(), "inserted")
        .when(null_safe_equal("before", "after", view.times), "kept")
        .otherwise("replaced")
    )
    joined_df = after_df.alias("after").join(previous_times_df, view.entity, "left")
    return joined_df.select(
        view.entity, action.alias("action"), *view.times, *view.fields
    )
