-- For finished tree runs with mean skill <= 0, the three cells with the largest validation / train RMSE ratio.
WITH cur AS (
    SELECT run_id, metric_key, step, value FROM run_metrics
    QUALIFY row_number() OVER (PARTITION BY run_id, metric_key, step ORDER BY logged_at DESC, value DESC) = 1
),
sc AS (
    SELECT run_id, metric_key, arg_max(value, step) AS value FROM cur GROUP BY run_id, metric_key
),
runs_low AS (
    SELECT r.run_id FROM runs r JOIN sc ON sc.run_id = r.run_id AND sc.metric_key = 'mean.skill'
    WHERE r.status = 'FINISHED' AND r.model_type = 'xgboost' AND sc.value <= 0
),
f AS (
    SELECT run_id, split_part(metric_key, '.', 2) AS metric, split_part(metric_key, '.', 3) AS target, split_part(metric_key, '.', 4) AS horizon, value
    FROM sc WHERE regexp_full_match(metric_key, 'fold[0-9]+\.(rmse|train_rmse)\.(ghi|dni|dhi)\.(15min|1h)')
),
cells AS (
    SELECT run_id, target, horizon, avg(value) FILTER (WHERE metric = 'rmse') AS v, avg(value) FILTER (WHERE metric = 'train_rmse') AS t
    FROM f JOIN runs_low USING (run_id) GROUP BY ALL
),
ranked AS (
    SELECT run_id, target, horizon, CASE WHEN t = 0 THEN 'inf'::DOUBLE ELSE v / t END AS ratio FROM cells WHERE v IS NOT NULL AND t IS NOT NULL
)
SELECT run_id, CAST(rank AS INTEGER) AS rank, target, horizon, ratio FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ratio DESC, target, horizon) AS rank FROM ranked
) WHERE rank <= 3
