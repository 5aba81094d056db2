"""Feature views: source staging, point-in-time retrieval, online lookup and validation."""

import operator
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when
from pyspark.sql.types import TimestampNTZType, TimestampType

from shelfpulse.functions.numbers import finite_or_null
from shelfpulse.functions.rows import all_not_null, null_safe_equal
from shelfpulse.functions.times import timestamp_to_ntz, time_literal, utc_now
from shelfpulse.operators.demand import WINDOW, is_high_demand
from shelfpulse.operators.keyed import as_of_join, get_latest_per_key, lookup_join
from shelfpulse.schemas import ORDERS
from shelfpulse.sizing import get_column_bounds

LOADED_AT = "_loaded_at"


@dataclass(frozen=True)
class FeatureView:
    """Typed feature ``fields`` of an ``entity``, valid for ``ttl`` after ``event_time``.

    Rows with the same entity and event time are deduplicated by latest ``created_time``, with
    remaining ties broken by the greatest field values.
    """

    name: str
    entity: str
    event_time: str
    created_time: str
    ttl: timedelta
    fields: Mapping[str, str]

    @classmethod
    def declared(cls, config: Mapping) -> "FeatureView":
        """Build a view from a JSON object of its attributes, with ``ttl`` in seconds."""
        if set(config) != set(cls.__annotations__):
            raise ValueError(
                f"A feature view is declared by {', '.join(cls.__annotations__)}"
            )
        return cls(**{**config, "ttl": timedelta(seconds=config["ttl"])})

    @property
    def times(self) -> list[str]:
        """The timestamp columns that order an entity's rows by recency."""
        return [self.event_time, self.created_time]

    @property
    def event_day(self) -> str:
        """The name of the source's optional date column, used for partition pruning."""
        return f"{self.event_time}_day"

    def typed_fields(self) -> list[Column]:
        """Return the fields cast to their declared types."""
        return [
            col(name).cast(dtype).alias(name) for name, dtype in self.fields.items()
        ]


ORDER_FEATURES = FeatureView(
    name="order_features",
    entity="order_id",
    event_time="order_timestamp",
    created_time=LOADED_AT,
    ttl=timedelta(days=1),
    fields={"product_id": "bigint", "quantity": "int", "total_amount": "float"},
)
LIVE_ORDER_FEATURES = replace(
    ORDER_FEATURES, name="live_order_features", created_time="lsn"
)
LAST_ORDER_OF_PRODUCT = replace(
    ORDER_FEATURES,
    name="last_order_of_product",
    entity="product_id",
    fields={"order_id": "bigint", "quantity": "int", "total_amount": "float"},
)
FEATURE_VIEWS = {view.name: view for view in (ORDER_FEATURES, LAST_ORDER_OF_PRODUCT)}


def stage_orders(orders: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Select the order columns and add a constant ``_loaded_at``, which defaults to now."""
    return orders.select(
        *ORDERS.names, time_literal(loaded_at or utc_now()).alias(LOADED_AT)
    )


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the latest staged snapshot, deduplicated by order ID."""
    return _select_snapshot(snapshots, F.max(LOADED_AT))


def get_earliest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the earliest staged snapshot, deduplicated by order ID."""
    return _select_snapshot(snapshots, F.min(LOADED_AT))


def _select_snapshot(snapshots: DataFrame, load_time: Column) -> DataFrame:
    snapshot = snapshots.filter(col(LOADED_AT) == snapshots.select(load_time).scalar())
    return snapshot.drop(LOADED_AT).dropDuplicates(["order_id"])


def validate_source(source: DataFrame, view: FeatureView) -> DataFrame:
    """Check that a batch or streaming source has the view's declared columns, and return it.

    Both time columns must be timestamps and are returned as ``timestamp_ntz`` in UTC.
    """
    for name in view.times:
        dtype = source.schema[name].dataType if name in source.columns else None
        if isinstance(dtype, TimestampType):
            source = source.withColumn(name, timestamp_to_ntz(col(name)))
        elif not isinstance(dtype, TimestampNTZType):
            actual_type = dtype.simpleString() if dtype else "missing"
            raise TypeError(
                f"{view.name} needs {name} to be a timestamp, but it is {actual_type}"
            )
    if missing := [
        name for name in (view.entity, *view.fields) if name not in source.columns
    ]:
        raise ValueError(f"The source of {view.name} lacks {', '.join(missing)}")
    return source


def project_feature_view(source: DataFrame, view: FeatureView) -> DataFrame:
    """Select the view's entity key, both time columns and typed fields."""
    return source.select(view.entity, *view.times, *view.typed_fields())


def get_latest_revisions(source: DataFrame, view: FeatureView) -> DataFrame:
    """Return the most recently created row for each entity and event time."""
    features = project_feature_view(source, view)
    return get_latest_per_key(
        features, [view.entity, view.event_time], [view.created_time]
    )


def get_latest_features(
    source: DataFrame,
    view: FeatureView,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return each entity's latest row with an event time between ``start`` and ``end``.

    Both bounds are inclusive and optional. Rows with a null entity or event time are excluded.
    """
    lower, upper = (
        None if bound is None else time_literal(bound) for bound in (start, end)
    )
    features = project_feature_view(
        _filter_by_event_time(source, view, lower, upper), view
    )
    valid_features = features.filter(all_not_null(view.entity, view.event_time))
    return get_latest_per_key(valid_features, [view.entity], view.times)


def _filter_by_event_time(
    source: DataFrame, view: FeatureView, lower: Column | None, upper: Column | None
) -> DataFrame:
    """Filter on event time using the optional, inclusive ``lower`` and ``upper`` bounds.

    Spark cannot skip row groups on ``timestamp_ntz``, so also filter the day column if present.
    """
    for compare, bound in ((operator.ge, lower), (operator.le, upper)):
        if bound is not None:
            source = source.filter(compare(col(view.event_time), bound))
            if view.event_day in source.columns:
                source = source.filter(compare(col(view.event_day), bound.cast("date")))
    return source


def point_in_time_join(
    requests: DataFrame,
    source: DataFrame,
    view: FeatureView,
    time_col: str = "event_timestamp",
    request_id: str | None = None,
) -> DataFrame:
    """Join each request to its entity's features as of ``time_col``.

    All fields come from one source row, so nulls are never forward-filled from older rows.
    Unmatched requests are kept, and requests are deduplicated by ``request_id`` if given.
    """
    if bounds := get_column_bounds(requests, time_col):
        # Filter out rows that no request can match before the shuffle.
        lower, upper = map(time_literal, bounds)
        source = _filter_by_event_time(source, view, lower - lit(view.ttl), upper)
    joined = as_of_join(
        requests,
        project_feature_view(source, view),
        view.entity,
        time_col,
        view.event_time,
        max_age=view.ttl,
        newest_by=[view.created_time],
        row_id=request_id,
    )
    return joined.select(
        *requests.columns, *_feature_columns(col("match"), view, "matched")
    )


def lookup_features(
    requests: DataFrame,
    online: DataFrame,
    view: FeatureView,
    request_id: str | None = None,
) -> DataFrame:
    """Left-join requests to the online table on the entity key. The TTL is not applied."""
    features = online.select(
        view.entity, struct(view.event_time, *view.fields).alias("match")
    )
    joined = lookup_join(requests, features, view.entity, request_id)
    return joined.select(
        *requests.columns, *_feature_columns(col("match"), view, "found")
    )


def _feature_columns(match: Column, view: FeatureView, flag_col: str) -> list[Column]:
    return [
        match.isNotNull().alias(flag_col),
        match[view.event_time].alias("feature_timestamp"),
        *(match[name].alias(name) for name in view.fields),
    ]


def compute_feature_coverage(
    requests: DataFrame,
    source: DataFrame,
    view: FeatureView,
    time_col: str = "event_timestamp",
    request_id: str | None = None,
) -> DataFrame:
    """Compute the daily count and share of point-in-time requests by outcome.

    Outcomes are ``matched``, ``invalid`` (null entity or time), ``unknown`` (no features for the
    entity), ``expired`` (features older than the TTL) and ``not_yet`` (only future features).
    """
    event_times = source.select(view.entity, view.event_time)
    joined = as_of_join(
        requests, event_times, view.entity, time_col, view.event_time, row_id=request_id
    )
    outcome = (
        when(~all_not_null(view.entity, time_col), "invalid")
        .when(~col("has_history"), "unknown")
        .when(col("match").isNull(), "not_yet")
        .when(col("match")[view.event_time] < col(time_col) - lit(view.ttl), "expired")
        .otherwise("matched")
    )
    grouped = joined.groupBy(
        col(time_col).cast("date").alias("request_day"), outcome.alias("outcome")
    )
    day_total = F.sum("request_count").over(Window.partitionBy("request_day"))
    return grouped.agg(count("*").alias("request_count")).withColumn(
        "day_share", col("request_count") / day_total
    )


def find_stale_features(
    online: DataFrame, live: DataFrame, view: FeatureView
) -> DataFrame:
    """Find entities that are ``missing`` online, ``deleted`` from the live table or ``changed``."""
    served = online.select(
        view.entity, struct(view.event_time, *view.fields).alias("online")
    )
    expected = live.select(view.entity, struct(*view.typed_fields()).alias("source"))
    stale_reason = (
        when(col("online").isNull(), "missing")
        .when(col("source").isNull(), "deleted")
        .when(~null_safe_equal("online", "source", view.fields), "changed")
    )
    compared = served.join(expected, view.entity, "full").select(
        view.entity,
        stale_reason.alias("problem"),
        col("online")[view.event_time].alias("feature_timestamp"),
        *(
            col(side)[name].alias(f"{side}_{name}")
            for name in view.fields
            for side in ("online", "source")
        ),
    )
    return compared.filter(col("problem").isNotNull())


def compute_serving_skew(
    requests: DataFrame, stats: DataFrame, max_age: timedelta = timedelta(days=1)
) -> DataFrame:
    """Compare each pricing request's average with the latest window closed at request time."""
    average = finite_or_null(col("avg_quantity"))
    request_avgs = requests.select(
        "request_id", "product_id", "requested_at", average.alias("sent_avg")
    )
    closed_windows = stats.select(
        "product_id",
        (col("window_start") + lit(WINDOW)).alias("closed_at"),
        average.alias("stored_avg"),
    )
    joined = as_of_join(
        request_avgs,
        closed_windows,
        "product_id",
        "requested_at",
        "closed_at",
        max_age,
        row_id="request_id",
    )
    sent_avg = col("sent_avg")
    stored_avg = col("match.stored_avg")
    difference = sent_avg - stored_avg
    label_differs = is_high_demand(sent_avg) != is_high_demand(stored_avg)
    return joined.select(
        "request_id",
        "product_id",
        (col("match.closed_at") - lit(WINDOW)).alias("window_start"),
        sent_avg,
        stored_avg,
        difference.alias("difference"),
        when(difference.isNotNull(), label_differs).alias("label_differs"),
    )
