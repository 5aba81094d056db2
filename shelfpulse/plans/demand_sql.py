"""DuckDB SQL equivalents of the demand queries."""

from shelfpulse.plans.changes_sql import INSERTS, MERGE_CHANGES_INTO_ORDERS

HIGH_DEMAND = "coalesce(avg_quantity > 10 AND NOT isnan(avg_quantity), false)"


def _window_start_sql(time: str) -> str:
    return f"time_bucket(INTERVAL 10 SECOND, {time})"


def _window_stats_sql(orders: str, time: str) -> str:
    return f"""
    SELECT product_id, (sum(quantity) // nullif(count(quantity), 0))::DOUBLE AS avg_quantity,
           window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*) AS order_count
    FROM (SELECT *, {_window_start_sql(time)} AS window_start FROM ({orders}) WHERE {time} IS NOT NULL)
    GROUP BY product_id, window_start
    """


BACKFILL_PRODUCT_STATS = _window_stats_sql(INSERTS, "arrived_at")

PRODUCT_STATS_BY_ORDER_TIME = _window_stats_sql("FROM source_orders", "order_timestamp")

EXACT_AVERAGE_PRODUCT_STATS = f"""
SELECT product_id, window_start, window_start + INTERVAL 10 SECOND AS window_end,
       avg(quantity) AS exact_avg, trunc(exact_avg)::BIGINT::DOUBLE AS truncated_avg,
       coalesce(exact_avg > 10 AND truncated_avg <= 10, false) AS label_changes
FROM (SELECT *, {_window_start_sql("arrived_at")} AS window_start FROM ({INSERTS}))
GROUP BY product_id, window_start
"""

RESTATE_STATS_AFTER_CHANGES = f"""
SELECT product_id, window_start,
       CASE WHEN o.avg_quantity IS NULL THEN 'insert' WHEN n.avg_quantity IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       o.avg_quantity AS old_avg_quantity, n.avg_quantity AS new_avg_quantity
FROM ({PRODUCT_STATS_BY_ORDER_TIME}) o
FULL JOIN ({_window_stats_sql(MERGE_CHANGES_INTO_ORDERS, "order_timestamp")}) n
    USING (product_id, window_start)
WHERE product_id IS NOT NULL AND o.avg_quantity IS DISTINCT FROM n.avg_quantity
"""

CATEGORY_DEMAND_BY_HOUR = f"""
SELECT category, hour(window_start)::INT AS hour_of_day, count(*) AS window_count,
       count(DISTINCT product_id) AS product_count,
       avg(avg_quantity) FILTER (isfinite(avg_quantity)) AS mean_avg_quantity,
       count(*) FILTER ({HIGH_DEMAND}) AS high_demand_windows,
       high_demand_windows / window_count AS high_demand_share
FROM product_stats LEFT JOIN products USING (product_id)
GROUP BY category, hour_of_day
"""

HIGH_DEMAND_SPELLS = f"""
WITH marked AS (
    SELECT *,
           coalesce(window_start > lag(window_start) OVER own + INTERVAL 10 SECOND, true) AS opens
    FROM product_stats WHERE {HIGH_DEMAND}
    WINDOW own AS (PARTITION BY product_id ORDER BY window_start)
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY product_id ORDER BY window_start) AS spell
    FROM marked
)
SELECT product_id, min(window_start) AS spell_start,
       max(window_start) + INTERVAL 10 SECOND AS spell_end, count(*) AS window_count,
       max(avg_quantity) AS peak_avg_quantity
FROM numbered GROUP BY product_id, spell
"""

STREAMED_STATS = f"""
SELECT * EXCLUDE (order_count) FROM ({BACKFILL_PRODUCT_STATS}) WHERE product_id IS NOT NULL
"""

RECONCILE_STATS_WITH_TOPIC = f"""
SELECT product_id, window_start,
       CASE WHEN s.product_id IS NULL THEN 'missing' WHEN t.product_id IS NULL THEN 'surplus'
            WHEN s.avg_quantity IS DISTINCT FROM t.avg_quantity THEN 'wrong' END AS problem,
       s.avg_quantity AS stored_avg, t.avg_quantity AS recomputed_avg
FROM product_stats s FULL JOIN ({STREAMED_STATS}) t USING (product_id, window_start)
WHERE problem IS NOT NULL
  AND window_start >= (SELECT min(arrived_at) FROM order_messages)
  AND window_start <= (SELECT max(arrived_at) FROM order_messages)
  AND window_start >= (SELECT min(window_start) FROM product_stats)
  AND window_start <= (SELECT max(window_start) FROM product_stats)
"""

STREAM_PRODUCT_STATS = f"""
WITH streamed AS ({STREAMED_STATS})
FROM streamed UNION ALL FROM product_stats ANTI JOIN streamed USING (product_id, window_start)
"""

STREAM_CLOSED_WINDOWS = f"""
FROM ({STREAMED_STATS}) WHERE window_end <= (SELECT max(arrived_at) FROM order_messages)
"""

STREAM_STATS_WITHOUT_RESENDS = _window_stats_sql(
    f"""
    FROM ({INSERTS}) WHERE order_id IS NOT NULL
    QUALIFY product_id IS NOT NULL
        AND row_number() OVER (
            PARTITION BY order_id ORDER BY arrived_at, msg_offset, partition_no
        ) = 1
    """,
    "arrived_at",
)

STREAM_STATS_BY_ORDER_TIME = _window_stats_sql(
    f"""
    FROM ({INSERTS}) WHERE product_id IS NOT NULL
        AND arrived_at <= {_window_start_sql("order_timestamp")} + INTERVAL 610 SECOND
    """,
    "order_timestamp",
)
