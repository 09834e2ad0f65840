-- Current value per run, key and step (latest logged_at, ties to the larger value), with the key parsed.
WITH cur AS (
    SELECT run_id, metric_key, step, value FROM run_metrics
    QUALIFY row_number() OVER (PARTITION BY run_id, metric_key, step ORDER BY logged_at DESC, value DESC) = 1
),
k AS (
    SELECT *, regexp_full_match(metric_key, '(fold([0-9]+)|promo|mean)\.([A-Za-z0-9_]+)(\.(ghi|dni|dhi)\.(15min|1h))?') AS ok FROM cur
)
SELECT run_id, metric_key, step,
    CASE WHEN ok THEN CASE WHEN starts_with(metric_key, 'fold') THEN 'fold' ELSE split_part(metric_key, '.', 1) END END AS scope,
    CASE WHEN ok AND starts_with(metric_key, 'fold') THEN CAST(regexp_extract(metric_key, '^fold([0-9]+)', 1) AS INTEGER) END AS fold,
    CASE WHEN ok THEN split_part(metric_key, '.', 2) END AS metric,
    CASE WHEN ok THEN nullif(split_part(metric_key, '.', 3), '') END AS target,
    CASE WHEN ok THEN nullif(split_part(metric_key, '.', 4), '') END AS horizon,
    value
FROM k
