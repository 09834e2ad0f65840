-- Fold-level skill of each finished tree or sequence run against its site's latest baseline run.
WITH cur AS (
    SELECT run_id, metric_key, step, value FROM run_metrics
    QUALIFY row_number() OVER (PARTITION BY run_id, metric_key, step ORDER BY logged_at DESC, value DESC) = 1
),
sc AS (
    SELECT run_id, metric_key, arg_max(value, step) AS value FROM cur GROUP BY run_id, metric_key
),
fr AS (
    SELECT run_id, metric_key, value,
        CAST(regexp_extract(metric_key, '^fold([0-9]+)\.', 1) AS INTEGER) AS fold,
        split_part(metric_key, '.', 3) AS target, split_part(metric_key, '.', 4) AS horizon
    FROM sc WHERE regexp_full_match(metric_key, 'fold[0-9]+\.rmse\.(ghi|dni|dhi)\.(15min|1h)')
),
base AS (
    SELECT site_id, run_id FROM runs
    WHERE model_type = 'persistence' AND status = 'FINISHED' AND git_commit IS NOT NULL AND data_hash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY start_time DESC, run_id DESC) = 1
),
cand AS (SELECT run_id, site_id FROM runs WHERE status = 'FINISHED' AND model_type IN ('xgboost', 'lstm'))
SELECT c.run_id, b.run_id AS baseline_run_id, f.fold, f.target, f.horizon,
    CASE WHEN bf.value IS NULL THEN NULL WHEN bf.value <= 0 THEN '-inf'::DOUBLE ELSE 1 - f.value / bf.value END AS skill,
    CASE WHEN bf.value IS NULL THEN 'missing_baseline' ELSE 'ok' END AS status
FROM cand c JOIN fr f USING (run_id)
LEFT JOIN base b ON b.site_id = c.site_id
LEFT JOIN fr bf ON bf.run_id = b.run_id AND bf.metric_key = f.metric_key
