-- Short identifiers of each site's latest finished run per model type.
SELECT site_id, model_type, run_id, substr(run_id, 1, 8) AS run_short, substr(git_commit, 1, 8) AS commit_short,
       substr(data_hash, 1, 12) AS data_short
FROM runs WHERE status = 'FINISHED' AND model_type IN ('persistence', 'xgboost', 'lstm')
QUALIFY row_number() OVER (PARTITION BY site_id, model_type ORDER BY start_time DESC, run_id DESC) = 1
