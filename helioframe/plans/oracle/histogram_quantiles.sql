-- p50 and p95 latency per five-minute window, interpolated linearly inside histogram buckets.
WITH calls AS (
    SELECT * FROM serving_log QUALIFY row_number() OVER (PARTITION BY call_id) = 1
),
bounds AS (
    SELECT i, le, CASE WHEN i = 1 THEN 0.0 ELSE lag(le) OVER (ORDER BY i) END AS lo
    FROM (SELECT unnest(range(1, 12)) AS i, unnest([0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 'inf'::DOUBLE]) AS le)
),
cum AS (
    SELECT to_timestamp(floor(epoch(c.logged_at) / 300) * 300) AS window_start, b.i, b.le, b.lo,
           count(*) FILTER (WHERE c.latency_ms / 1000.0 <= b.le) AS cum
    FROM calls c CROSS JOIN bounds b GROUP BY ALL
),
cum2 AS (
    SELECT *, coalesce(lag(cum) OVER (PARTITION BY window_start ORDER BY i), 0) AS cum_lo,
           max(cum) OVER (PARTITION BY window_start) AS total
    FROM cum
),
qs AS (SELECT unnest([0.5, 0.95]) AS q),
pick AS (
    SELECT c.*, qs.q, qs.q * c.total AS rank FROM cum2 c CROSS JOIN qs
    WHERE c.cum >= qs.q * c.total AND c.total > 0
    QUALIFY row_number() OVER (PARTITION BY c.window_start, qs.q ORDER BY c.i) = 1
)
SELECT window_start, q,
    CASE WHEN le = 'inf'::DOUBLE THEN 5.0
         WHEN cum - cum_lo > 0 THEN lo + (le - lo) * (rank - cum_lo) / (cum - cum_lo)
         ELSE lo END AS latency_seconds,
    total AS count
FROM pick
