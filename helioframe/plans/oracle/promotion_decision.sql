-- Per site: promote the newest commit's candidate, or reject it for no candidate, leakage or too little skill.
WITH cur AS (
    SELECT run_id, metric_key, step, value FROM run_metrics
    QUALIFY row_number() OVER (PARTITION BY run_id, metric_key, step ORDER BY logged_at DESC, value DESC) = 1
),
sc AS (
    SELECT run_id, metric_key, arg_max(value, step) AS value FROM cur GROUP BY run_id, metric_key
),
ps AS (SELECT run_id, value AS promo_mean_skill FROM sc WHERE metric_key = 'promo.mean_skill'),
r AS (
    SELECT * FROM runs WHERE status = 'FINISHED' AND git_commit IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id, git_commit ORDER BY start_time DESC, run_id DESC) <= 50
),
per_type AS (
    SELECT r.site_id, r.git_commit, r.model_type, r.run_id, r.start_time, ps.promo_mean_skill FROM r LEFT JOIN ps USING (run_id)
    WHERE r.model_type IN ('persistence', 'xgboost', 'lstm')
    QUALIFY row_number() OVER (PARTITION BY r.site_id, r.git_commit, r.model_type ORDER BY r.start_time DESC, r.run_id DESC) = 1
),
keys AS (SELECT DISTINCT site_id, git_commit FROM r),
agg AS (
    SELECT site_id, git_commit, list(model_type) AS types, count(*) FILTER (WHERE promo_mean_skill IS NULL) AS noskill FROM per_type GROUP BY ALL
),
best AS (
    SELECT site_id, git_commit, run_id, model_type, promo_mean_skill FROM per_type
    QUALIFY row_number() OVER (PARTITION BY site_id, git_commit ORDER BY promo_mean_skill DESC NULLS LAST, start_time DESC, run_id DESC) = 1
),
j AS (
    SELECT k.site_id, k.git_commit, b.run_id, b.model_type, b.promo_mean_skill,
        list_sort(list_filter(['lstm', 'persistence', 'xgboost'], lambda t: NOT list_contains(coalesce(a.types, []::VARCHAR[]), t))) AS missing,
        coalesce(a.noskill, 0) AS noskill
    FROM keys k LEFT JOIN agg a USING (site_id, git_commit) LEFT JOIN best b USING (site_id, git_commit)
),
cand AS (
SELECT site_id, git_commit,
    CASE WHEN len(missing) = 0 AND noskill = 0 THEN run_id END AS run_id,
    CASE WHEN len(missing) = 0 AND noskill = 0 THEN model_type END AS model_type,
    CASE WHEN len(missing) = 0 AND noskill = 0 THEN promo_mean_skill END AS promo_mean_skill,
    CASE WHEN len(missing) = 0 AND noskill = 0 THEN 'ok' ELSE 'reject_no_candidate' END AS status,
    missing
FROM j
),
newest AS (
    SELECT site_id, git_commit FROM runs WHERE status = 'FINISHED' AND git_commit IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY start_time DESC, run_id DESC) = 1
),
guard AS (
    SELECT run_id,
        train_window_end IS NOT NULL AND data_hash IS NOT NULL
        AND train_window_end <= TIMESTAMPTZ '2025-09-10 00:00:00+00' AND train_window_end <= TIMESTAMPTZ '2025-11-10 00:00:00+00' AS passed
    FROM runs
),
vstate AS (
    SELECT model_name, version, stage, run_id FROM model_versions
    QUALIFY row_number() OVER (PARTITION BY model_name, version ORDER BY changed_at DESC, stage DESC) = 1
),
prod AS (
    SELECT model_name, version AS incumbent_version, run_id AS inc_run FROM vstate WHERE stage = 'Production'
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version DESC) = 1
),
d AS (
    SELECT n.site_id, n.git_commit, c.run_id AS candidate_run_id, c.promo_mean_skill AS candidate_skill, c.status,
        g.passed, p.incumbent_version, p.inc_run, ips.promo_mean_skill AS incumbent_skill
    FROM newest n
    LEFT JOIN cand c USING (site_id, git_commit)
    LEFT JOIN guard g ON g.run_id = c.run_id
    LEFT JOIN prod p ON p.model_name = 'site_' || CAST(n.site_id AS VARCHAR) || '_forecaster'
    LEFT JOIN ps ips ON ips.run_id = p.inc_run
)
SELECT site_id, git_commit, candidate_run_id, candidate_skill, CAST(incumbent_version AS INTEGER) AS incumbent_version, incumbent_skill,
    CASE WHEN coalesce(status, '') <> 'ok' THEN 'reject_no_candidate'
         WHEN NOT coalesce(passed, false) THEN 'reject_leakage'
         WHEN incumbent_version IS NULL OR inc_run IS NULL OR incumbent_skill IS NULL OR candidate_skill - incumbent_skill >= 0.02 THEN 'promote'
         ELSE 'reject_skill' END AS decision
FROM d
