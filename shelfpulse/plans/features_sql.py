"""DuckDB reference SQL for the feature queries."""

from shelfpulse.plans.changes_sql import ORDER_CHANGES

_FIELDS = "product_id, quantity, total_amount::DOUBLE::FLOAT AS total_amount"
_REQUESTS = "SELECT DISTINCT * FROM feature_requests"
_WITHIN_A_DAY = (
    "order_timestamp BETWEEN event_timestamp - INTERVAL 24 HOUR AND event_timestamp"
)


def _latest_features_sql(rows: str, created: str = "_loaded_at") -> str:
    return f"""
    SELECT order_id, order_timestamp, {created}, {_FIELDS} FROM ({rows})
    WHERE order_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY order_timestamp DESC, {created} DESC NULLS LAST
    ) = 1
    """


def _as_of_join_sql(entity: str, other_id_col: str) -> str:
    return f"""
    SELECT request_id, r.{entity}, event_timestamp, b.order_id IS NOT NULL AS matched,
           order_timestamp AS feature_timestamp, b.{other_id_col}, quantity,
           total_amount::DOUBLE::FLOAT AS total_amount
    FROM ({_REQUESTS}) r LEFT JOIN bronze_orders b ON r.{entity} = b.{entity} AND {_WITHIN_A_DAY}
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY order_timestamp DESC, _loaded_at DESC, b.order_id DESC
    ) = 1
    """


_ONLINE = _latest_features_sql("FROM bronze_orders")

SNAPSHOT_ORDERS_TO_BRONZE = (
    "SELECT *, TIMESTAMP '2025-03-08' AS _loaded_at FROM source_orders"
)

LATEST_ORDER_REVISIONS = f"""
SELECT order_id, order_timestamp, _loaded_at, {_FIELDS} FROM bronze_orders
QUALIFY row_number() OVER (PARTITION BY order_id, order_timestamp ORDER BY _loaded_at DESC) = 1
"""

HISTORICAL_ORDER_FEATURES = _as_of_join_sql("order_id", "product_id")

PRODUCT_FEATURES_AS_OF = _as_of_join_sql("product_id", "order_id")

FEATURE_COVERAGE_BY_DAY = f"""
SELECT event_timestamp::DATE AS request_day, outcome, count(*) AS request_count,
       count(*) / sum(count(*)) OVER (PARTITION BY request_day) AS day_share
FROM (
    SELECT event_timestamp, CASE
        WHEN order_id IS NULL OR event_timestamp IS NULL THEN 'invalid'
        WHEN count(order_timestamp) = 0 THEN 'unknown'
        WHEN bool_or({_WITHIN_A_DAY}) THEN 'matched'
        WHEN min(order_timestamp) < event_timestamp THEN 'expired'
        ELSE 'not_yet' END AS outcome
    FROM ({_REQUESTS}) LEFT JOIN bronze_orders USING (order_id)
    GROUP BY request_id, order_id, event_timestamp
) GROUP BY request_day, outcome
"""

MATERIALIZE_ONLINE_FEATURES = _latest_features_sql(
    "FROM bronze_orders WHERE order_timestamp BETWEEN '2025-02-01' AND '2025-03-08'"
)

MATERIALIZE_FEATURES_INCREMENTALLY = f"""
SELECT order_id, order_timestamp, _loaded_at, {_FIELDS}
FROM bronze_orders JOIN (
    SELECT _loaded_at, lag(_loaded_at) OVER (ORDER BY _loaded_at) AS previous_load
    FROM (SELECT DISTINCT _loaded_at FROM bronze_orders)
) USING (_loaded_at)
WHERE order_timestamp BETWEEN coalesce(previous_load, order_timestamp) AND _loaded_at
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at DESC) = 1
"""

REFRESH_FEATURES_FROM_SOURCE = f"""
SELECT order_id,
       CASE WHEN was_stored THEN 'kept'
            WHEN count(*) OVER (PARTITION BY order_id) = 1 THEN 'inserted'
            ELSE 'replaced' END AS action,
       order_timestamp, _loaded_at, product_id, quantity, total_amount
FROM (
    SELECT *, true AS was_stored FROM ({_ONLINE})
    UNION ALL SELECT *, false FROM ({_latest_features_sql(SNAPSHOT_ORDERS_TO_BRONZE)})
)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY order_timestamp DESC, _loaded_at DESC, was_stored DESC
) = 1
"""

_LOOKUPS = f"""
SELECT request_id, r.order_id, o.order_id IS NOT NULL AS found,
       order_timestamp AS feature_timestamp, o.product_id, quantity, total_amount
FROM feature_requests r LEFT JOIN ({_ONLINE}) o ON r.order_id = o.order_id
"""

LOOKUP_ONLINE_FEATURES = f"SELECT DISTINCT * FROM ({_LOOKUPS})"

STREAM_FEATURE_LOOKUP = f"SELECT * EXCLUDE (feature_timestamp) FROM ({_LOOKUPS})"

STREAM_ONLINE_FEATURES = _latest_features_sql(
    f"FROM source_orders UNION ALL BY NAME FROM ({ORDER_CHANGES}) WHERE op <> 'd'",
    created="lsn",
)

STALE_ONLINE_FEATURES = f"""
SELECT order_id,
       CASE WHEN o.order_id IS NULL THEN 'missing' WHEN s.order_id IS NULL THEN 'deleted'
            ELSE 'changed' END AS problem,
       order_timestamp AS feature_timestamp,
       o.product_id AS online_product_id, s.product_id AS source_product_id,
       o.quantity AS online_quantity, s.quantity AS source_quantity,
       o.total_amount AS online_total_amount, s.total_amount AS source_total_amount
FROM ({_ONLINE}) o FULL JOIN (SELECT order_id, {_FIELDS} FROM source_orders) s USING (order_id)
WHERE o.order_id IS DISTINCT FROM s.order_id OR o.product_id IS DISTINCT FROM s.product_id
   OR o.quantity IS DISTINCT FROM s.quantity OR o.total_amount IS DISTINCT FROM s.total_amount
"""

REQUEST_FEATURE_SKEW = """
SELECT request_id, r.product_id, window_start,
       CASE WHEN isfinite(r.avg_quantity) THEN r.avg_quantity END AS sent_avg,
       CASE WHEN isfinite(s.avg_quantity) THEN s.avg_quantity END AS stored_avg,
       sent_avg - stored_avg AS difference, (sent_avg > 10) <> (stored_avg > 10) AS label_differs
FROM price_requests r LEFT JOIN product_stats s ON r.product_id = s.product_id
    AND window_start + INTERVAL 10 SECOND BETWEEN requested_at - INTERVAL 24 HOUR AND requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY window_start DESC) = 1
"""


def _latest_view_feature_sql(
    source: str, entity: str, time_cols: str, feature: str, condition: str
) -> str:
    return f"""(
        SELECT max(struct_pack({time_cols}, {feature})) FROM {source} s
        WHERE s.{entity} = r.{entity} AND {time_cols.partition(",")[0]} {condition}
    )"""


_DEMAND = ("product_stats", "product_id", "window_end, window_start", "avg_quantity")
_ORDER = ("bronze_orders", "order_id", "order_timestamp, _loaded_at", "quantity")
_WITHIN_HOURS = "BETWEEN event_timestamp - INTERVAL {} HOUR AND event_timestamp"

SERVE_DECLARED_FEATURE_VIEWS = f"""
SELECT request_id,
       demand.window_end AS online_demand_time, demand.avg_quantity::FLOAT AS online_avg_quantity,
       placed.order_timestamp AS online_order_time, placed.quantity AS online_quantity,
       past_demand.window_end AS past_demand_time,
       past_demand.avg_quantity::FLOAT AS past_avg_quantity,
       past_placed.order_timestamp AS past_order_time, past_placed.quantity AS past_quantity
FROM (
    SELECT request_id, {_latest_view_feature_sql(*_DEMAND, "IS NOT NULL")} AS demand,
           {_latest_view_feature_sql(*_ORDER, "IS NOT NULL")} AS placed,
           {_latest_view_feature_sql(*_DEMAND, _WITHIN_HOURS.format(6))} AS past_demand,
           {_latest_view_feature_sql(*_ORDER, _WITHIN_HOURS.format(24))} AS past_placed
    FROM ({_REQUESTS}) r
)
"""
