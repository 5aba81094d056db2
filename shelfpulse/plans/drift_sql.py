"""DuckDB SQL equivalents of the drift queries, except exact p-values, which it cannot compute."""

from shelfpulse.plans.demand_sql import HIGH_DEMAND
from shelfpulse.plans.models_sql import DEMAND_TRAINING_FRAME

_BASELINE = f"SELECT *, {HIGH_DEMAND}::INT AS high_demand FROM training_baseline"
_FEATURES = ("avg_quantity", "hour_of_day")


def _finite_values_sql(
    rows: str, columns: tuple[str, ...], group_key: str = "0"
) -> str:
    """Build SQL that unpivots the finite values of ``columns``, each with its group key."""
    return " UNION ALL ".join(f"""
        SELECT {group_key} AS part, '{name}' AS column_name, {name}::DOUBLE AS x FROM ({rows})
        WHERE isfinite(x) AND part IS NOT NULL
        """ for name in columns)


def _value_counts_sql(baseline: str, current: str) -> str:
    return f"""
    SELECT part, column_name, x, count(*) FILTER (side = 0) AS b, count(*) FILTER (side = 1) AS c,
           sum(b) OVER (PARTITION BY part, column_name)::BIGINT AS n,
           sum(c) OVER (PARTITION BY part, column_name)::BIGINT AS m
    FROM (SELECT *, 0 AS side FROM ({baseline}) UNION ALL SELECT *, 1 FROM ({current}))
    GROUP BY part, column_name, x
    """


def _drift_sql(baseline: str, current: str) -> str:
    return f"""
    SELECT *, area / greatest(stddev, 0.001) AS distance, distance >= 0.1 AS drifted
    FROM (
        SELECT part, column_name, n AS baseline_rows, m AS current_rows,
               sum(b * x) / n AS baseline_mean, sum(c * x) / m AS current_mean,
               max(gap) AS largest_gap, coalesce(sum(gap * width), 0) AS area
        FROM (
            SELECT *, abs(sum(b) OVER rising / n - sum(c) OVER rising / m) AS gap,
                   lead(x) OVER rising - x AS width
            FROM ({_value_counts_sql(baseline, current)}) WHERE n > 0 AND m > 0
            WINDOW rising AS (PARTITION BY part, column_name ORDER BY x)
        ) GROUP BY part, column_name, n, m
    ) JOIN (SELECT part, column_name, stddev_pop(x) AS stddev FROM ({baseline}) GROUP BY ALL)
        USING (part, column_name)
    """


def _daily_drift_sql(rows: str, columns: tuple[str, ...], time: str) -> str:
    days = f"(SELECT list(DISTINCT {time}::DATE) FROM ({rows}))"
    baseline = _finite_values_sql(
        f"SELECT *, unnest({days}) AS day FROM training_baseline", columns, "day"
    )
    return _drift_sql(baseline, _finite_values_sql(rows, columns, f"{time}::DATE"))


def _baseline_and_live_sql(
    columns: tuple[str, ...], group_key: str = "0"
) -> tuple[str, str]:
    return _finite_values_sql(_BASELINE, columns, group_key), _finite_values_sql(
        DEMAND_TRAINING_FRAME, columns, group_key
    )


WASSERSTEIN_DRIFT = f"""
SELECT column_name, baseline_rows, current_rows, area AS raw_distance, stddev AS baseline_stddev,
       distance, drifted
FROM ({_drift_sql(*_baseline_and_live_sql(_FEATURES))})
"""

JENSEN_SHANNON_DRIFT = f"""
SELECT column_name, n AS baseline_rows, m AS current_rows, count(*) AS distinct_values,
       sqrt(greatest(0, sum(
           CASE WHEN b > 0 THEN p * ln(2 * p / (p + q)) ELSE 0 END
           + CASE WHEN c > 0 THEN q * ln(2 * q / (p + q)) ELSE 0 END
       ) / 2)) AS distance,
       distance >= 0.1 AS drifted
FROM (
    SELECT *, b / n AS p, c / m AS q
    FROM ({_value_counts_sql(*_baseline_and_live_sql(("product_id", "hour_of_day", "high_demand")))})
    WHERE n > 0 AND m > 0
) GROUP BY column_name, n, m
"""

DAILY_DRIFT_TREND = f"""
SELECT part AS stats_day, column_name, baseline_rows, current_rows, distance, drifted,
       avg(drifted::INT) OVER (PARTITION BY part) >= 0.5 AS dataset_drift
FROM ({_daily_drift_sql(DEMAND_TRAINING_FRAME, _FEATURES, "window_start")})
"""

STREAM_REQUEST_DRIFT = f"""
SELECT part AS request_day, baseline_rows, current_rows, distance, drifted
FROM ({_daily_drift_sql("FROM price_requests", ("avg_quantity",), "requested_at")})
"""

DRIFT_BY_PRODUCT = f"""
SELECT part AS product_id, baseline_rows, current_rows, baseline_mean, current_mean,
       largest_gap AS statistic,
       CASE WHEN scaled < 0.1 THEN 1 WHEN tail < 1e-9 THEN 0 ELSE tail END AS p_value,
       p_value <= 0.05 AS drifted
FROM (
    SELECT * EXCLUDE (drifted),
           largest_gap * sqrt(baseline_rows * current_rows / (baseline_rows + current_rows))
               AS scaled,
           2 * list_sum([pow(-1, k - 1) * exp(-2 * pow(k * scaled, 2)) FOR k IN range(1, 101)])
               AS tail
    FROM ({_drift_sql(*_baseline_and_live_sql(("avg_quantity",), "product_id"))})
)
"""

_OLDEST_COPY = """
SELECT DISTINCT * FROM bronze_orders WHERE _loaded_at = (SELECT min(_loaded_at) FROM bronze_orders)
"""
_NEWER_ORDERS = f"FROM source_orders ANTI JOIN ({_OLDEST_COPY}) USING (order_id)"
_ORDER_FEATURES = ("quantity", "total_amount")

ORDER_FEATURE_DRIFT = f"""
SELECT column_name, baseline_rows, current_rows, largest_gap AS ks_statistic, distance, drifted
FROM ({_drift_sql(_finite_values_sql(_OLDEST_COPY, _ORDER_FEATURES), _finite_values_sql(_NEWER_ORDERS, _ORDER_FEATURES))})
"""

_BINNED = [
    f"SELECT * REPLACE (floor(x) AS x) FROM ({values})"
    for values in _baseline_and_live_sql(_FEATURES)
]

DRIFT_HISTOGRAMS = f"""
SELECT column_name, x AS bin_start, b AS baseline_count, c AS current_count,
       b / nullif(n, 0) AS baseline_share, c / nullif(m, 0) AS current_share
FROM ({_value_counts_sql(*_BINNED)})
"""
