-- Clear-sky irradiance (Spencer, Kasten-Young, Ineichen-Perez) at every clean-series row of a known site.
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
cs_sun AS (
    SELECT r.*, s.latitude AS _lat, s.longitude AS _lon, s.altitude_m AS _alt, coalesce(s.linke_turbidity, 3.0) AS _tl,
           2 * pi() * (dayofyear(period_end AT TIME ZONE 'UTC') - 1) / 365.0 AS _b,
           hour(period_end AT TIME ZONE 'UTC') + minute(period_end AT TIME ZONE 'UTC') / 60.0 AS _hrs
    FROM clean r JOIN sites s USING (site_id)
),
cs_pos AS (
    SELECT *,
        0.006918 - 0.399912 * cos(_b) + 0.070257 * sin(_b) - 0.006758 * cos(2 * _b) + 0.000907 * sin(2 * _b)
            - 0.002697 * cos(3 * _b) + 0.00148 * sin(3 * _b) AS _decl,
        229.18 * (0.000075 + 0.001868 * cos(_b) - 0.032077 * sin(_b) - 0.014615 * cos(2 * _b) - 0.040849 * sin(2 * _b)) AS _eot,
        1366.1 * (1.00011 + 0.034221 * cos(_b) + 0.00128 * sin(_b) + 0.000719 * cos(2 * _b) + 0.000077 * sin(2 * _b)) AS _i0
    FROM cs_sun
),
cs_cz AS (
    SELECT *, sin(radians(_lat)) * sin(_decl) + cos(radians(_lat)) * cos(_decl) * cos(radians(15 * (_hrs - 12) + _lon + _eot / 4)) AS cz
    FROM cs_pos
),
cs_am AS (
    SELECT *, pow(1 - 2.25577e-5 * _alt, 5.25588) / (cz + 0.50572 * pow(96.07995 - degrees(acos(greatest(least(cz, 1.0), -1.0))), -1.6364)) AS _am,
           exp(-_alt / 8000.0) AS _f1, exp(-_alt / 1250.0) AS _f2
    FROM cs_cz
),
cs_ghi AS (
    SELECT *, (5.09e-5 * _alt + 0.868) * _i0 * cz * exp(-(3.92e-5 * _alt + 0.0387) * _am * (_f1 + _f2 * (_tl - 1))) AS _ghi
    FROM cs_am
),
cs_dni AS (
    SELECT *, least((0.664 + 0.163 / _f1) * _i0 * exp(-0.09 * _am * (_tl - 1)), _ghi * (1 - (0.1 - 0.2 * exp(-_tl)) / (0.1 + 0.882 / _f1)) / cz) AS _dni
    FROM cs_ghi
),
cs AS (
    SELECT * EXCLUDE (_lat, _lon, _alt, _tl, _b, _hrs, _decl, _eot, _i0, _am, _f1, _f2, _ghi, _dni),
        CASE WHEN cz > 0 THEN _ghi ELSE 0.0 END AS cs_ghi,
        CASE WHEN cz > 0 THEN _dni ELSE 0.0 END AS cs_dni,
        CASE WHEN cz > 0 THEN _ghi - _dni * cz ELSE 0.0 END AS cs_dhi
    FROM cs_dni
)
SELECT site_id, period_end, cz, cs_ghi, cs_dni, cs_dhi FROM cs
