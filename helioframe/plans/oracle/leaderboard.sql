-- Cell-by-model table of mean metrics of each site's latest finished run per model type.
WITH cur AS (
    SELECT run_id, metric_key, step, value FROM run_metrics
    QUALIFY row_number() OVER (PARTITION BY run_id, metric_key, step ORDER BY logged_at DESC, value DESC) = 1
),
sc AS (
    SELECT run_id, metric_key, arg_max(value, step) AS value FROM cur GROUP BY run_id, metric_key
),
chosen AS (
    SELECT site_id, model_type, run_id FROM runs WHERE status = 'FINISHED' AND model_type IN ('persistence', 'xgboost', 'lstm')
    QUALIFY row_number() OVER (PARTITION BY site_id, model_type ORDER BY start_time DESC, run_id DESC) = 1
),
m AS (
    SELECT run_id, CASE WHEN starts_with(metric_key, 'mean.') THEN 'mean' ELSE 'fold' END AS scope,
        split_part(metric_key, '.', 2) AS metric, split_part(metric_key, '.', 3) AS target, split_part(metric_key, '.', 4) AS horizon, value
    FROM sc WHERE regexp_full_match(metric_key, '(mean|fold[0-9]+)\.(mae|rmse|skill)\.(ghi|dni|dhi)\.(15min|1h)')
),
v AS (
    SELECT c.site_id, c.model_type, m.target, m.horizon, m.metric,
        coalesce(max(m.value) FILTER (WHERE scope = 'mean'), avg(m.value) FILTER (WHERE scope = 'fold')) AS value
    FROM chosen c JOIN m USING (run_id) GROUP BY ALL
),
grid AS (
    SELECT DISTINCT site_id, t.target, h.horizon, k.metric FROM chosen,
        (VALUES ('ghi'), ('dni'), ('dhi')) t(target), (VALUES ('15min'), ('1h')) h(horizon), (VALUES ('mae'), ('rmse'), ('skill')) k(metric)
)
SELECT g.site_id, g.target, g.horizon, g.metric,
    max(v.value) FILTER (WHERE v.model_type = 'persistence') AS persistence,
    max(v.value) FILTER (WHERE v.model_type = 'xgboost') AS xgboost,
    max(v.value) FILTER (WHERE v.model_type = 'lstm') AS lstm
FROM grid g LEFT JOIN v USING (site_id, target, horizon, metric) GROUP BY ALL
