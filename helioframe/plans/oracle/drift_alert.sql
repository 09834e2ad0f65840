-- Origins where all drift features have full windows and the largest PSI stays above 3 at this and the previous origin.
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
bounds AS (
    SELECT site_id, min(period_end) AS first, max(period_end) AS last FROM clean GROUP BY site_id
),
okb AS (
    SELECT site_id FROM bounds
    WHERE first < TIMESTAMPTZ '2025-09-10 00:00:00+00' AND TIMESTAMPTZ '2025-11-10 00:00:00+00' <= last
      AND first < TIMESTAMPTZ '2026-05-10 00:00:00+00' AND TIMESTAMPTZ '2026-05-10 00:00:00+00' <= last
),
origins AS (
    SELECT ft.* FROM ft JOIN okb USING (site_id) WHERE CASE WHEN ft.period_end < TIMESTAMPTZ '2025-09-10 00:00:00+00' THEN 'train' WHEN ft.period_end < TIMESTAMPTZ '2025-11-10 00:00:00+00' THEN 'promo' ELSE 'replay' END = 'replay'
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY period_end DESC) > 4
),
hz AS (
    SELECT o.site_id, o.period_end AS origin, h.horizon, o.period_end + to_minutes(15 * h.horizon) AS valid_ts,
           o.ghi AS y_ghi, o.dni AS y_dni, o.dhi AS y_dhi, o.cs_ghi AS c_ghi, o.cs_dni AS c_dni, o.cs_dhi AS c_dhi
    FROM origins o, (VALUES (1), (4)) h(horizon)
),
tj AS (
    SELECT hz.*, c.ghi AS t_ghi, c.dni AS t_dni, c.dhi AS t_dhi FROM hz JOIN clean c ON c.site_id = hz.site_id AND c.period_end = hz.valid_ts
),
tcs_sun AS (
    SELECT r.*, s.latitude AS _lat, s.longitude AS _lon, s.altitude_m AS _alt, coalesce(s.linke_turbidity, 3.0) AS _tl,
           2 * pi() * (dayofyear(valid_ts AT TIME ZONE 'UTC') - 1) / 365.0 AS _b,
           hour(valid_ts AT TIME ZONE 'UTC') + minute(valid_ts AT TIME ZONE 'UTC') / 60.0 AS _hrs
    FROM tj r JOIN sites s USING (site_id)
),
tcs_pos AS (
    SELECT *,
        0.006918 - 0.399912 * cos(_b) + 0.070257 * sin(_b) - 0.006758 * cos(2 * _b) + 0.000907 * sin(2 * _b)
            - 0.002697 * cos(3 * _b) + 0.00148 * sin(3 * _b) AS _decl,
        229.18 * (0.000075 + 0.001868 * cos(_b) - 0.032077 * sin(_b) - 0.014615 * cos(2 * _b) - 0.040849 * sin(2 * _b)) AS _eot,
        1366.1 * (1.00011 + 0.034221 * cos(_b) + 0.00128 * sin(_b) + 0.000719 * cos(2 * _b) + 0.000077 * sin(2 * _b)) AS _i0
    FROM tcs_sun
),
tcs_cz AS (
    SELECT *, sin(radians(_lat)) * sin(_decl) + cos(radians(_lat)) * cos(_decl) * cos(radians(15 * (_hrs - 12) + _lon + _eot / 4)) AS cz
    FROM tcs_pos
),
tcs_am AS (
    SELECT *, pow(1 - 2.25577e-5 * _alt, 5.25588) / (cz + 0.50572 * pow(96.07995 - degrees(acos(greatest(least(cz, 1.0), -1.0))), -1.6364)) AS _am,
           exp(-_alt / 8000.0) AS _f1, exp(-_alt / 1250.0) AS _f2
    FROM tcs_cz
),
tcs_ghi AS (
    SELECT *, (5.09e-5 * _alt + 0.868) * _i0 * cz * exp(-(3.92e-5 * _alt + 0.0387) * _am * (_f1 + _f2 * (_tl - 1))) AS _ghi
    FROM tcs_am
),
tcs_dni AS (
    SELECT *, least((0.664 + 0.163 / _f1) * _i0 * exp(-0.09 * _am * (_tl - 1)), _ghi * (1 - (0.1 - 0.2 * exp(-_tl)) / (0.1 + 0.882 / _f1)) / cz) AS _dni
    FROM tcs_ghi
),
tcs AS (
    SELECT * EXCLUDE (_lat, _lon, _alt, _tl, _b, _hrs, _decl, _eot, _i0, _am, _f1, _f2, _ghi, _dni),
        CASE WHEN cz > 0 THEN _ghi ELSE 0.0 END AS cs_ghi,
        CASE WHEN cz > 0 THEN _dni ELSE 0.0 END AS cs_dni,
        CASE WHEN cz > 0 THEN _ghi - _dni * cz ELSE 0.0 END AS cs_dhi
    FROM tcs_dni
),
long AS (
    SELECT site_id, origin, CAST(horizon AS INTEGER) AS horizon, valid_ts, u.*
    FROM tcs, unnest([
        {'target': 'ghi', 'y': y_ghi, 'cs': c_ghi, 'truth': t_ghi, 'cs_h': cs_ghi},
        {'target': 'dni', 'y': y_dni, 'cs': c_dni, 'truth': t_dni, 'cs_h': cs_dni},
        {'target': 'dhi', 'y': y_dhi, 'cs': c_dhi, 'truth': t_dhi, 'cs_h': cs_dhi}
    ]) AS t(u)
),
res AS (
    SELECT site_id, origin, target, horizon, truth,
        CASE WHEN y IS NULL THEN NULL WHEN cs > 1e-6 THEN least(greatest(y / cs, 0.0), 1.5) * cs_h ELSE 0.0 END AS pred,
        CASE WHEN y IS NULL THEN NULL WHEN cs > 0.001 THEN y / cs * cs_h ELSE 0.0 END AS base
    FROM long
),
rr AS (
    SELECT site_id, origin, target, horizon, pred, truth, pred - truth AS residual, abs(pred - truth) AS abs_residual, base - truth AS base_residual FROM res
),
rw AS (
    SELECT site_id, origin, target, horizon,
        count(*) OVER w AS n, avg(abs(residual)) OVER w AS _mae, sqrt(avg(residual * residual) OVER w) AS _rmse,
        sqrt(avg(base_residual * base_residual) OVER w) AS _brmse
    FROM rr WHERE residual IS NOT NULL AND base_residual IS NOT NULL
    WINDOW w AS (PARTITION BY site_id, target, horizon ORDER BY origin ROWS BETWEEN 95 PRECEDING AND CURRENT ROW)
),
re AS (
    SELECT site_id, origin, target, horizon, CAST(n AS INTEGER) AS n,
        CASE WHEN n >= 16 THEN _mae END AS mae, CASE WHEN n >= 16 THEN _rmse END AS rmse, CASE WHEN n >= 16 THEN _brmse END AS base_rmse,
        CASE WHEN n >= 16 AND _brmse <> 0 THEN 1 - _rmse / _brmse END AS skill
    FROM rw
),
train_vals AS (
    SELECT ft.site_id, u.feature, u.value
    FROM ft JOIN okb USING (site_id), unnest([{'feature': 'k_t', 'value': k_t}, {'feature': 'ghi_lag1', 'value': ghi_lag1}, {'feature': 'zenith', 'value': zenith}]) AS t(u)
    WHERE CASE WHEN ft.period_end < TIMESTAMPTZ '2025-09-10 00:00:00+00' THEN 'train' WHEN ft.period_end < TIMESTAMPTZ '2025-11-10 00:00:00+00' THEN 'promo' ELSE 'replay' END = 'train' AND u.value IS NOT NULL AND NOT isnan(u.value) AND NOT isinf(u.value)
),
q AS (
    SELECT site_id, feature, list_sort(list_distinct(quantile_cont(value, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS d, min(value) AS mn
    FROM train_vals GROUP BY ALL
),
grid AS (SELECT site_id, f.feature FROM okb, (VALUES ('k_t'), ('ghi_lag1'), ('zenith')) f(feature)),
edges AS (
    SELECT g.site_id, g.feature, q.d IS NULL AS empty,
        CASE WHEN q.d IS NULL THEN [-1.0, 0.0, 1.0]
             WHEN len(q.d) < 3 THEN ['-inf'::DOUBLE, q.mn, 'inf'::DOUBLE]
             ELSE list_concat(['-inf'::DOUBLE], list_slice(q.d, 2, len(q.d) - 1), ['inf'::DOUBLE]) END AS edges
    FROM grid g LEFT JOIN q USING (site_id, feature)
),
binned AS (
    SELECT v.site_id, v.feature, len(list_filter(list_slice(e.edges, 2, len(e.edges) - 1), lambda x: x <= v.value)) AS bin
    FROM train_vals v JOIN edges e USING (site_id, feature) WHERE NOT e.empty
),
counts AS (
    SELECT site_id, feature, count(*) AS n, [count(*) FILTER (WHERE bin = 0), count(*) FILTER (WHERE bin = 1), count(*) FILTER (WHERE bin = 2), count(*) FILTER (WHERE bin = 3), count(*) FILTER (WHERE bin = 4), count(*) FILTER (WHERE bin = 5), count(*) FILTER (WHERE bin = 6), count(*) FILTER (WHERE bin = 7), count(*) FILTER (WHERE bin = 8), count(*) FILTER (WHERE bin = 9)] AS c FROM binned GROUP BY ALL
),
ref AS (
    SELECT e.site_id, e.feature, e.edges,
        CASE WHEN e.empty THEN [0.5, 0.5] ELSE list_transform(list_slice(k.c, 1, len(e.edges) - 1), lambda x: x / k.n) END AS shares
    FROM edges e LEFT JOIN counts k USING (site_id, feature)
),
cur AS (
    SELECT o.site_id, o.period_end AS origin, u.feature, u.value,
        u.value IS NOT NULL AND NOT isnan(u.value) AND NOT isinf(u.value) AS fin
    FROM origins o, unnest([{'feature': 'k_t', 'value': k_t}, {'feature': 'ghi_lag1', 'value': ghi_lag1}, {'feature': 'zenith', 'value': zenith}]) AS t(u)
),
cb AS (
    SELECT c.*, r.shares,
        CASE WHEN fin THEN len(list_filter(list_slice(r.edges, 2, len(r.edges) - 1), lambda x: x <= c.value)) END AS bin,
        sum(CAST(fin AS INTEGER)) OVER (PARTITION BY c.site_id, c.feature ORDER BY c.origin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rk
    FROM cur c JOIN ref r USING (site_id, feature)
),
win AS (
    SELECT site_id, origin, feature, shares,
        sum(CAST(fin AS INTEGER)) OVER w AS n,
        [sum(CASE WHEN bin = 0 THEN 1 ELSE 0 END) OVER w, sum(CASE WHEN bin = 1 THEN 1 ELSE 0 END) OVER w, sum(CASE WHEN bin = 2 THEN 1 ELSE 0 END) OVER w, sum(CASE WHEN bin = 3 THEN 1 ELSE 0 END) OVER w, sum(CASE WHEN bin = 4 THEN 1 ELSE 0 END) OVER w, sum(CASE WHEN bin = 5 THEN 1 ELSE 0 END) OVER w, sum(CASE WHEN bin = 6 THEN 1 ELSE 0 END) OVER w, sum(CASE WHEN bin = 7 THEN 1 ELSE 0 END) OVER w, sum(CASE WHEN bin = 8 THEN 1 ELSE 0 END) OVER w, sum(CASE WHEN bin = 9 THEN 1 ELSE 0 END) OVER w] AS cnt
    FROM cb WINDOW w AS (PARTITION BY site_id, feature ORDER BY rk RANGE BETWEEN 95 PRECEDING AND CURRENT ROW)
),
psi AS (
    SELECT site_id, origin, feature, CAST(n AS INTEGER) AS n,
        CASE WHEN n >= 24 THEN list_sum(list_transform(range(len(shares)), lambda i:
            (CASE WHEN cnt[i + 1] = 0 THEN 1e-4 ELSE cnt[i + 1] / n END - CASE WHEN shares[i + 1] = 0 THEN 1e-4 ELSE shares[i + 1] END)
            * ln((CASE WHEN cnt[i + 1] = 0 THEN 1e-4 ELSE cnt[i + 1] / n END) / (CASE WHEN shares[i + 1] = 0 THEN 1e-4 ELSE shares[i + 1] END)))) END AS psi
    FROM win
),
g AS (
    SELECT site_id, origin, max(psi) AS max_psi, arg_min(feature, (-psi, feature)) AS worst_feature,
        coalesce(count(*) = 3 AND min(n) = 96 AND max(psi) > 3.0, false) AS hot
    FROM psi GROUP BY ALL
)
SELECT a.site_id, a.origin, a.max_psi, a.worst_feature FROM g a JOIN g b ON b.site_id = a.site_id AND b.origin = a.origin - INTERVAL 15 MINUTES
WHERE a.hot AND b.hot
