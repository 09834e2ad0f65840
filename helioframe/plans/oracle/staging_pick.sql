-- Per site, the newest commit's finished run with the best cross-validation mean skill (missing counts as 0).
WITH cur AS (
    SELECT run_id, metric_key, step, value FROM run_metrics
    QUALIFY row_number() OVER (PARTITION BY run_id, metric_key, step ORDER BY logged_at DESC, value DESC) = 1
),
sc AS (
    SELECT run_id, metric_key, arg_max(value, step) AS value FROM cur GROUP BY run_id, metric_key
),
commits AS (
    SELECT site_id, git_commit FROM runs WHERE status = 'FINISHED' AND git_commit IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY start_time DESC, run_id DESC) = 1
),
r AS (
    SELECT r.*, coalesce(sc.value, 0.0) AS mean_skill FROM runs r JOIN commits USING (site_id, git_commit)
    LEFT JOIN sc ON sc.run_id = r.run_id AND sc.metric_key = 'mean.skill'
    WHERE r.status = 'FINISHED'
)
SELECT site_id, run_id, model_type, mean_skill, 'Staging' AS stage FROM r
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY mean_skill DESC, start_time DESC, run_id DESC) = 1
