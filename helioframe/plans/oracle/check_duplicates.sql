-- Raw zoned rows repeating a site's timestamp, and exact copies of whole raw rows.
WITH p AS (
    SELECT *, TRY_CAST(period_end AS TIMESTAMPTZ) AS ts FROM readings
    WHERE regexp_full_match(period_end, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|\+00:00)')
),
per_ts AS (SELECT site_id, ts, count(*) AS c FROM p GROUP BY site_id, ts),
dup AS (
    SELECT site_id, sum(c - 1) AS n_duplicate, min(ts) FILTER (WHERE c > 1) AS first_dup_ts FROM per_ts GROUP BY site_id
),
exact AS (
    SELECT site_id, sum(c - 1) AS n_exact FROM (
        SELECT site_id, count(*) AS c FROM p
        GROUP BY site_id, source_file, line_no, period_end, period, ghi, dni, dhi, gti, air_temp, wind_speed_100m, zenith, azimuth, cloud_opacity
    ) GROUP BY site_id
)
SELECT site_id, CAST(n_duplicate AS BIGINT) AS n_duplicate, CAST(n_exact AS BIGINT) AS n_exact, first_dup_ts
FROM dup JOIN exact USING (site_id)
