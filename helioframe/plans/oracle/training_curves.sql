-- Train loss, validation loss and validation skill per run, fold and step, on the union of steps.
WITH cur AS (
    SELECT run_id, metric_key, step, value FROM run_metrics
    QUALIFY row_number() OVER (PARTITION BY run_id, metric_key, step ORDER BY logged_at DESC, value DESC) = 1
),
c AS (
    SELECT run_id, step, CAST(regexp_extract(metric_key, '^fold([0-9]+)\.', 1) AS INTEGER) AS fold,
           regexp_extract(metric_key, '^fold[0-9]+\.(train_loss|val_loss|val_skill)$', 1) AS metric, value
    FROM cur WHERE regexp_full_match(metric_key, 'fold[0-9]+\.(train_loss|val_loss|val_skill)')
)
SELECT run_id, fold, step,
    max(value) FILTER (WHERE metric = 'train_loss') AS train_loss,
    max(value) FILTER (WHERE metric = 'val_loss') AS val_loss,
    max(value) FILTER (WHERE metric = 'val_skill') AS val_skill
FROM c GROUP BY run_id, fold, step
