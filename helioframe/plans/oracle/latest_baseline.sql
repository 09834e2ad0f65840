-- Newest finished persistence run per site that carries a commit and a data hash.
SELECT site_id, run_id, start_time, git_commit, data_hash FROM runs
WHERE model_type = 'persistence' AND status = 'FINISHED' AND git_commit IS NOT NULL AND data_hash IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY start_time DESC, run_id DESC) = 1
