-- Train, promotion and replay bounds per site, from the reference time 2026-05-10T00:00Z.
WITH parsed AS (
    SELECT site_id, source_file, line_no, period, TRY_CAST(period_end AS TIMESTAMPTZ) AS ts,
           ghi, dni, dhi, gti, air_temp, wind_speed_100m, zenith, azimuth
    FROM readings
    WHERE regexp_full_match(period_end, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|\+00:00)')
),
clean AS (
    SELECT site_id, ts AS period_end, period,
           CASE WHEN isnan(ghi) THEN NULL ELSE ghi END AS ghi, CASE WHEN isnan(dni) THEN NULL ELSE dni END AS dni, CASE WHEN isnan(dhi) THEN NULL ELSE dhi END AS dhi, CASE WHEN isnan(gti) THEN NULL ELSE gti END AS gti, CASE WHEN isnan(air_temp) THEN NULL ELSE air_temp END AS air_temp, CASE WHEN isnan(wind_speed_100m) THEN NULL ELSE wind_speed_100m END AS wind_speed_100m, CASE WHEN isnan(zenith) THEN NULL ELSE zenith END AS zenith, CASE WHEN isnan(azimuth) THEN NULL ELSE azimuth END AS azimuth
    FROM parsed
    WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id, ts ORDER BY source_file DESC, line_no DESC) = 1
),
e AS (
    SELECT site_id, min(period_end) AS first, max(period_end) AS last,
        TIMESTAMPTZ '2026-05-10 00:00:00+00' AS now_ts,
        TIMESTAMPTZ '2025-09-10 00:00:00+00' AS train_end,
        TIMESTAMPTZ '2025-11-10 00:00:00+00' AS promo_end
    FROM clean GROUP BY site_id
),
st AS (
    SELECT *, CASE WHEN first < train_end AND train_end < promo_end AND promo_end <= last AND first < now_ts AND now_ts <= last THEN 'ok'
                   WHEN first >= train_end THEN 'history_too_short' ELSE 'series_ends_before_now' END AS status
    FROM e
)
SELECT site_id, 'train' AS split, first AS "start", train_end AS "end", 'left' AS inclusive, status FROM st
UNION ALL SELECT site_id, 'promo', train_end, promo_end, 'left', status FROM st
UNION ALL SELECT site_id, 'replay', promo_end, last, 'both', status FROM st
