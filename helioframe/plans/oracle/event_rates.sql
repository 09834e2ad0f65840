-- Calls per second by status and failure reason in one-minute windows, each call_id counted once.
WITH calls AS (
    SELECT * FROM serving_log QUALIFY row_number() OVER (PARTITION BY call_id) = 1
)
SELECT to_timestamp(floor(epoch(logged_at) / 60) * 60) AS window_start, status, failure_reason,
       count(*) AS count, count(*) / 60.0 AS rate
FROM calls GROUP BY ALL
