-- Cyclic UTC hour-of-day and day-of-year terms.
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
t AS (SELECT site_id, period_end, hour(period_end AT TIME ZONE 'UTC') + minute(period_end AT TIME ZONE 'UTC') / 60.0 AS _h,
             dayofyear(period_end AT TIME ZONE 'UTC') AS _doy FROM clean)
SELECT site_id, period_end, sin(2 * pi() * _h / 24) AS hour_sin, cos(2 * pi() * _h / 24) AS hour_cos,
        sin(2 * pi() * _doy / 365.25) AS doy_sin, cos(2 * pi() * _doy / 365.25) AS doy_cos FROM t
