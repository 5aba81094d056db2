"""DuckDB reference SQL for the inputs to pricing decisions.

The decisions themselves require a model. Queries that depend on predictions substitute the
labeling rule the model is trained on: ``avg_quantity > 10``.
"""

from shelfpulse.plans.demand_sql import PRODUCT_STATS_BY_ORDER_TIME, STREAMED_STATS

_VALID = "coalesce(isfinite(avg_quantity), false) AND hour_of_day IS NOT NULL"

DISTINCT_REQUESTS = f"""
SELECT DISTINCT request_id, avg_quantity, hour_of_day, {_VALID} AS valid FROM price_requests
"""

VALID_REQUESTS = (
    f"SELECT request_id, avg_quantity, hour_of_day FROM price_requests WHERE {_VALID}"
)

LATEST_WINDOWS = """
SELECT product_id, base_price, max(window_start) AS window_start,
       arg_max(avg_quantity, window_start) AS avg_quantity
FROM products LEFT JOIN (FROM product_stats WHERE isfinite(avg_quantity)) USING (product_id)
GROUP BY ALL
"""

STREAMED_FEATURES = f"""
SELECT product_id, window_start, avg_quantity, hour(window_start)::INT AS hour_of_day
FROM ({STREAMED_STATS}) WHERE avg_quantity IS NOT NULL
"""

LOGGED_INSERT_AVERAGES = """
SELECT product_id, time_bucket(INTERVAL 10 SECOND, committed_at) AS window_start,
       (sum(quantity) // count(*))::DOUBLE AS avg_quantity
FROM (SELECT DISTINCT * FROM change_log)
WHERE source_schema = 'public' AND source_table = 'orders' AND op = 'c'
  AND product_id IS NOT NULL AND quantity IS NOT NULL
GROUP BY ALL
"""

CONFIDENCE_CALIBRATION = """
SELECT own.avg_quantity > 10 AS high_demand,
       (CASE WHEN high_demand THEN 0.95 ELSE 0.80 END)::DOUBLE AS confidence, count(*) AS decisions,
       avg(((own.avg_quantity > 10) = (later.avg_quantity > 10))::INT) AS confirmed_share
FROM product_stats own JOIN product_stats later
  ON later.product_id = own.product_id
  AND later.window_start = own.window_start + INTERVAL 10 SECOND
WHERE isfinite(own.avg_quantity) AND isfinite(later.avg_quantity)
GROUP BY high_demand
"""

PRICE_UPLIFT_BY_DAY = f"""
SELECT order_timestamp::DATE AS order_day, count(*) AS order_count,
       count(*) FILTER (avg_quantity > 10) AS raised_orders,
       sum(total_amount)::DECIMAL(24,2) AS revenue,
       sum(if(avg_quantity > 10, total_amount * 0.2, 0))::DECIMAL(24,2) AS added_revenue
FROM source_orders o LEFT JOIN ({PRODUCT_STATS_BY_ORDER_TIME}) s
  ON s.product_id = o.product_id AND window_end = time_bucket(INTERVAL 10 SECOND, order_timestamp)
GROUP BY order_day
"""

LAST_LIVE_WINDOWS = f"""
SELECT request_id, r.product_id, max(window_start) AS window_start,
       arg_max(avg_quantity, window_start) AS avg_quantity
FROM feature_requests r LEFT JOIN ({STREAMED_STATS}) s
  ON s.product_id = r.product_id AND avg_quantity IS NOT NULL
  AND window_end BETWEEN event_timestamp - INTERVAL 24 HOUR AND event_timestamp
GROUP BY ALL
"""

ESTIMATE_PRICE_RESPONSE = """
WITH sales AS (
    SELECT *, ((total_amount::DECIMAL(18, 2) * 200)::BIGINT + quantity) // (2 * quantity::BIGINT)
        AS cents
    FROM source_orders JOIN products USING (product_id) WHERE quantity > 0
), centred AS (
    SELECT *, min(cents) OVER own < max(cents) OVER own AS varies,
           ln(cents) - avg(ln(cents)) OVER own AS x, ln(quantity) - avg(ln(quantity)) OVER own AS y
    FROM sales WHERE cents > 0 WINDOW own AS (PARTITION BY product_id)
), sloped AS (
    SELECT *, if(bool_or(varies) OVER own, sum(x * y) OVER own / sum(x * x) OVER own, NULL) AS slope
    FROM centred WINDOW own AS (PARTITION BY category)
), fitted AS (
    SELECT category, count(*) AS order_count, count(DISTINCT product_id) AS product_count,
           count(*) FILTER (cents > base_price::DECIMAL(18, 2) * 100) AS raised_orders,
           max(slope) AS elasticity,
           if(order_count - product_count > 1,
              sqrt(sum((y - slope * x) ** 2) / (order_count - product_count - 1) / sum(x * x)),
              NULL) AS standard_error
    FROM sloped GROUP BY category
)
SELECT * REPLACE (if(abs(elasticity) < 1e-6, 0, elasticity) AS elasticity,
                  if(standard_error < 1e-6, 0, standard_error) AS standard_error)
FROM fitted
"""
