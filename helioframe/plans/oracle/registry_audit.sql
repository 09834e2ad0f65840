-- Per version that ever served in production: when it started, when it left, and for how many days.
WITH first_prod AS (
    SELECT model_name, version, min(changed_at) AS prod_from FROM model_versions WHERE stage = 'Production' GROUP BY ALL
),
v AS (
    SELECT f.model_name, f.version, f.prod_from,
        min(m.changed_at) FILTER (WHERE m.stage <> 'Production' AND m.changed_at > f.prod_from) AS prod_to,
        arg_max(m.run_id, m.changed_at) AS run_id
    FROM first_prod f JOIN model_versions m USING (model_name, version) GROUP BY ALL
)
SELECT v.model_name, CAST(v.version AS INTEGER) AS version, v.run_id, r.model_type, v.prod_from, v.prod_to,
       (epoch(v.prod_to) - epoch(v.prod_from)) / 86400.0 AS days
FROM v LEFT JOIN runs r USING (run_id)
