"""DuckDB reference SQL for the model queries that do not require training."""

from shelfpulse.plans.demand_sql import HIGH_DEMAND

DEMAND_TRAINING_FRAME = f"""
SELECT product_id, window_start, avg_quantity, hour(window_start)::INT AS hour_of_day,
       {HIGH_DEMAND}::INT AS high_demand
FROM product_stats
"""

_NEWEST = "QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id) = 1"

LATEST_MODEL_RUNS = f"""
SELECT experiment, r.run_id, r.start_time, r.status,
       f.run_id AS finished_run_id, f.model_path AS finished_model_path
FROM (FROM model_runs {_NEWEST}) r
LEFT JOIN (FROM model_runs WHERE status = 'FINISHED' {_NEWEST}) f USING (experiment)
"""

COMPARE_RUN_SETTINGS = """
SELECT experiment, n_estimators, max_depth, count(*) AS run_count, count(accuracy) AS scored_runs,
       avg(accuracy) AS mean_accuracy, max(accuracy) AS best_accuracy,
       first(run_id ORDER BY accuracy DESC, start_time DESC, run_id)
           FILTER (accuracy IS NOT NULL) AS best_run_id
FROM (
    SELECT *, [p.setting FOR p IN params IF p.name = 'n_estimators'][-1] AS n_estimators,
           [p.setting FOR p IN params IF p.name = 'max_depth'][-1] AS max_depth,
           [m.score FOR m IN metrics IF m.name = 'accuracy'][-1] AS logged,
           CASE WHEN isfinite(logged) THEN logged END AS accuracy
    FROM model_runs WHERE status = 'FINISHED'
) GROUP BY ALL
"""
