-- Highest version currently in Production or Staging per model name, with its run's provenance.
WITH cur AS (
    SELECT model_name, version, stage, run_id FROM model_versions
    QUALIFY row_number() OVER (PARTITION BY model_name, version ORDER BY changed_at DESC, stage DESC) = 1
),
top AS (
    SELECT * FROM cur WHERE stage IN ('Production', 'Staging')
    QUALIFY row_number() OVER (PARTITION BY model_name, stage ORDER BY version DESC) = 1
)
SELECT t.model_name, t.stage, CAST(t.version AS INTEGER) AS version, t.run_id, r.model_type, r.git_commit, r.data_hash
FROM top t LEFT JOIN runs r USING (run_id)
