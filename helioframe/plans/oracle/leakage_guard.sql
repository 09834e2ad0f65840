-- Runs whose training window reaches into the promotion (from 2025-09-10) or replay (from 2025-11-10) data.
WITH r AS (
    SELECT run_id,
        CASE WHEN train_window_end IS NULL THEN 'missing_train_window'
             WHEN data_hash IS NULL THEN 'missing_data_hash'
             WHEN train_window_end > TIMESTAMPTZ '2025-09-10 00:00:00+00' THEN 'train_overlaps_promo'
             WHEN train_window_end > TIMESTAMPTZ '2025-11-10 00:00:00+00' THEN 'train_overlaps_replay' END AS reason
    FROM runs
)
SELECT run_id, reason IS NULL AS passed, reason FROM r
