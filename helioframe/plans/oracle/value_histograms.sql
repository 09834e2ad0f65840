-- Cumulative latency counts per site and bound, each call_id counted once.
WITH calls AS (
    SELECT * FROM serving_log QUALIFY row_number() OVER (PARTITION BY call_id) = 1
),
bounds AS (
    SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 'inf'::DOUBLE]) AS le
),
per_site AS (
    SELECT site_id, sum(latency_ms / 1000.0) AS sum_seconds, count(*) AS count FROM calls GROUP BY site_id
),
cum AS (
    SELECT c.site_id, b.le, count(*) FILTER (WHERE c.latency_ms / 1000.0 <= b.le) AS cum_count
    FROM calls c CROSS JOIN bounds b GROUP BY c.site_id, b.le
)
SELECT cum.site_id, cum.le, cum.cum_count, p.sum_seconds, p.count FROM cum JOIN per_site p USING (site_id)
