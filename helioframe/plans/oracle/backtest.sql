-- Persistence error per site, fold and cell over each validation block.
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
),
base AS (
    SELECT *, CASE WHEN ghi IS NULL THEN NULL WHEN cs_ghi > 0.001 THEN least(greatest(ghi / cs_ghi, 0.0), 1.5) ELSE 0.0 END AS k_t,
        CAST(zenith >= 90 AS TINYINT) AS is_night,
        CASE WHEN ghi IS NULL THEN NULL WHEN cs_ghi > 0.001 THEN least(greatest(ghi / cs_ghi, 0.0), 1.5) ELSE 0.0 END AS _k_ghi, CASE WHEN dni IS NULL THEN NULL WHEN cs_dni > 0.001 THEN least(greatest(dni / cs_dni, 0.0), 1.5) ELSE 0.0 END AS _k_dni, CASE WHEN dhi IS NULL THEN NULL WHEN cs_dhi > 0.001 THEN least(greatest(dhi / cs_dhi, 0.0), 1.5) ELSE 0.0 END AS _k_dhi,
        period_end AT TIME ZONE 'UTC' AS _t,
        hour(period_end AT TIME ZONE 'UTC') + minute(period_end AT TIME ZONE 'UTC') / 60.0 AS _h,
        dayofyear(period_end AT TIME ZONE 'UTC') AS _doy
    FROM cs
),
hist AS (
    SELECT site_id, period_end, ghi, dni, dhi, gti, air_temp, wind_speed_100m, zenith, azimuth, cs_ghi, cs_dni, cs_dhi, k_t, is_night,
        max(ghi) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 15 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) AS ghi_lag1, max(ghi) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 60 MINUTES PRECEDING) AS ghi_lag4, max(ghi) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 180 MINUTES PRECEDING AND INTERVAL 180 MINUTES PRECEDING) AS ghi_lag12, max(dni) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 15 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) AS dni_lag1, max(dni) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 60 MINUTES PRECEDING) AS dni_lag4, max(dni) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 180 MINUTES PRECEDING AND INTERVAL 180 MINUTES PRECEDING) AS dni_lag12, max(dhi) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 15 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) AS dhi_lag1, max(dhi) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 60 MINUTES PRECEDING) AS dhi_lag4, max(dhi) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 180 MINUTES PRECEDING AND INTERVAL 180 MINUTES PRECEDING) AS dhi_lag12, max(k_t) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 15 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) AS k_t_lag1, max(k_t) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 60 MINUTES PRECEDING) AS k_t_lag4, max(k_t) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 180 MINUTES PRECEDING AND INTERVAL 180 MINUTES PRECEDING) AS k_t_lag12, max(air_temp) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 15 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) AS air_temp_lag1, max(air_temp) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 60 MINUTES PRECEDING) AS air_temp_lag4, max(air_temp) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 180 MINUTES PRECEDING AND INTERVAL 180 MINUTES PRECEDING) AS air_temp_lag12, max(wind_speed_100m) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 15 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) AS wind_speed_100m_lag1, max(wind_speed_100m) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 60 MINUTES PRECEDING) AS wind_speed_100m_lag4, max(wind_speed_100m) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 180 MINUTES PRECEDING AND INTERVAL 180 MINUTES PRECEDING) AS wind_speed_100m_lag12,
        CASE WHEN count(ghi) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) = 4 THEN avg(ghi) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) END AS ghi_roll4, CASE WHEN count(ghi) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 180 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) = 12 THEN avg(ghi) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 180 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) END AS ghi_roll12, CASE WHEN count(dni) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) = 4 THEN avg(dni) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) END AS dni_roll4, CASE WHEN count(dni) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 180 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) = 12 THEN avg(dni) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 180 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) END AS dni_roll12, CASE WHEN count(dhi) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) = 4 THEN avg(dhi) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) END AS dhi_roll4, CASE WHEN count(dhi) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 180 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) = 12 THEN avg(dhi) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 180 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) END AS dhi_roll12, CASE WHEN count(k_t) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) = 4 THEN avg(k_t) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) END AS k_t_roll4, CASE WHEN count(k_t) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 180 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) = 12 THEN avg(k_t) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 180 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) END AS k_t_roll12, CASE WHEN count(air_temp) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) = 4 THEN avg(air_temp) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) END AS air_temp_roll4, CASE WHEN count(air_temp) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 180 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) = 12 THEN avg(air_temp) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 180 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) END AS air_temp_roll12, CASE WHEN count(wind_speed_100m) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) = 4 THEN avg(wind_speed_100m) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) END AS wind_speed_100m_roll4, CASE WHEN count(wind_speed_100m) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 180 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) = 12 THEN avg(wind_speed_100m) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 180 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) END AS wind_speed_100m_roll12,
        sin(2 * pi() * _h / 24) AS hour_sin, cos(2 * pi() * _h / 24) AS hour_cos,
        sin(2 * pi() * _doy / 365.25) AS doy_sin, cos(2 * pi() * _doy / 365.25) AS doy_cos,
        max(_k_ghi) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 15 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) AS _kp_ghi_1, max(_k_ghi) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 60 MINUTES PRECEDING) AS _kp_ghi_4, max(_k_dni) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 15 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) AS _kp_dni_1, max(_k_dni) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 60 MINUTES PRECEDING) AS _kp_dni_4, max(_k_dhi) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 15 MINUTES PRECEDING AND INTERVAL 15 MINUTES PRECEDING) AS _kp_dhi_1, max(_k_dhi) OVER (PARTITION BY site_id ORDER BY _t RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 60 MINUTES PRECEDING) AS _kp_dhi_4
    FROM base
),
ft AS (
    SELECT * FROM hist WHERE period_end IS NOT NULL AND ghi IS NOT NULL AND dni IS NOT NULL AND dhi IS NOT NULL AND gti IS NOT NULL AND air_temp IS NOT NULL AND wind_speed_100m IS NOT NULL AND zenith IS NOT NULL AND azimuth IS NOT NULL AND cs_ghi IS NOT NULL AND cs_dni IS NOT NULL AND cs_dhi IS NOT NULL AND k_t IS NOT NULL AND is_night IS NOT NULL AND ghi_lag1 IS NOT NULL AND ghi_lag4 IS NOT NULL AND ghi_lag12 IS NOT NULL AND dni_lag1 IS NOT NULL AND dni_lag4 IS NOT NULL AND dni_lag12 IS NOT NULL AND dhi_lag1 IS NOT NULL AND dhi_lag4 IS NOT NULL AND dhi_lag12 IS NOT NULL AND k_t_lag1 IS NOT NULL AND k_t_lag4 IS NOT NULL AND k_t_lag12 IS NOT NULL AND air_temp_lag1 IS NOT NULL AND air_temp_lag4 IS NOT NULL AND air_temp_lag12 IS NOT NULL AND wind_speed_100m_lag1 IS NOT NULL AND wind_speed_100m_lag4 IS NOT NULL AND wind_speed_100m_lag12 IS NOT NULL AND ghi_roll4 IS NOT NULL AND ghi_roll12 IS NOT NULL AND dni_roll4 IS NOT NULL AND dni_roll12 IS NOT NULL AND dhi_roll4 IS NOT NULL AND dhi_roll12 IS NOT NULL AND k_t_roll4 IS NOT NULL AND k_t_roll12 IS NOT NULL AND air_temp_roll4 IS NOT NULL AND air_temp_roll12 IS NOT NULL AND wind_speed_100m_roll4 IS NOT NULL AND wind_speed_100m_roll12 IS NOT NULL AND hour_sin IS NOT NULL AND hour_cos IS NOT NULL AND doy_sin IS NOT NULL AND doy_cos IS NOT NULL
),
fc AS (
    SELECT site_id, period_end, c.target, c.horizon, c.y_true, c.y_pred
    FROM ft, unnest([
        {'target': 'ghi', 'horizon': 1, 'y_true': ghi, 'y_pred': _kp_ghi_1 * CASE WHEN cs_ghi > 0.001 THEN cs_ghi ELSE 0.0 END},
        {'target': 'ghi', 'horizon': 4, 'y_true': ghi, 'y_pred': _kp_ghi_4 * CASE WHEN cs_ghi > 0.001 THEN cs_ghi ELSE 0.0 END},
        {'target': 'dni', 'horizon': 1, 'y_true': dni, 'y_pred': _kp_dni_1 * CASE WHEN cs_dni > 0.001 THEN cs_dni ELSE 0.0 END},
        {'target': 'dni', 'horizon': 4, 'y_true': dni, 'y_pred': _kp_dni_4 * CASE WHEN cs_dni > 0.001 THEN cs_dni ELSE 0.0 END},
        {'target': 'dhi', 'horizon': 1, 'y_true': dhi, 'y_pred': _kp_dhi_1 * CASE WHEN cs_dhi > 0.001 THEN cs_dhi ELSE 0.0 END},
        {'target': 'dhi', 'horizon': 4, 'y_true': dhi, 'y_pred': _kp_dhi_4 * CASE WHEN cs_dhi > 0.001 THEN cs_dhi ELSE 0.0 END}
    ]) AS u(c)
),
bounds AS (
    SELECT site_id, min(period_end) AS first, max(period_end) AS last FROM clean GROUP BY site_id
),
okb AS (
    SELECT site_id FROM bounds
    WHERE first < TIMESTAMPTZ '2025-09-10 00:00:00+00' AND TIMESTAMPTZ '2025-11-10 00:00:00+00' <= last
      AND first < TIMESTAMPTZ '2026-05-10 00:00:00+00' AND TIMESTAMPTZ '2026-05-10 00:00:00+00' <= last
),
ftsplit AS (SELECT ft.*, CASE WHEN ft.period_end < TIMESTAMPTZ '2025-09-10 00:00:00+00' THEN 'train' WHEN ft.period_end < TIMESTAMPTZ '2025-11-10 00:00:00+00' THEN 'promo' ELSE 'replay' END AS split FROM ft JOIN okb USING (site_id)),
tp AS (
    SELECT site_id, period_end, row_number() OVER (PARTITION BY site_id ORDER BY period_end) - 1 AS pos,
           count(*) OVER (PARTITION BY site_id) AS n
    FROM ftsplit WHERE split = 'train'
),
folds AS (
    SELECT site_id, f.fold, n - (2 - f.fold) * 2880 - 2880 AS val_start, n - (2 - f.fold) * 2880 AS val_end,
           n - (2 - f.fold) * 2880 - 2880 - 4 AS train_end, n - 3 * 2880 - 4 > 0 AS ok
    FROM (SELECT DISTINCT site_id, n FROM tp), (VALUES (0), (1), (2)) f(fold)
),
bt AS (
    SELECT fc.site_id, fo.fold, fc.target, fc.horizon,
        count(*) FILTER (WHERE fc.y_true IS NOT NULL AND fc.y_pred IS NOT NULL) AS n,
        count(*) FILTER (WHERE fc.y_pred IS NULL) AS n_missing,
        avg(abs(fc.y_pred - fc.y_true)) AS mae, sqrt(avg((fc.y_pred - fc.y_true) * (fc.y_pred - fc.y_true))) AS rmse
    FROM fc JOIN tp USING (site_id, period_end) JOIN folds fo ON fo.site_id = tp.site_id AND fo.ok AND tp.pos >= fo.val_start AND tp.pos < fo.val_end
    GROUP BY ALL
)
SELECT site_id, CAST(fold AS INTEGER) AS fold, target, horizon, n, n_missing, mae, rmse FROM bt
