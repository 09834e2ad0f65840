-- Mean and count of the tracked input features in accepted single-form requests per five minutes.
WITH p AS (
    SELECT request_id, site_id, received_at,
        CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END AS j
    FROM score_requests
),
f AS (
    SELECT *,
        j IS NOT NULL AND list_contains(json_keys(j), 'timestamp_utc') AS has_one,
        j IS NOT NULL AND list_contains(json_keys(j), 'timestamps_utc') AS has_seq
    FROM p
),
g AS (
    SELECT *,
        CASE WHEN j IS NULL OR (has_one AND has_seq) THEN NULL WHEN has_one THEN 'single' WHEN has_seq THEN 'sequence' END AS form
    FROM f
),
h AS (
    SELECT *,
        CASE WHEN form = 'sequence' AND json_type(j, '$.timestamps_utc') = 'ARRAY' THEN json_array_length(j, '$.timestamps_utc') ELSE -1 END AS n_stamps,
        CASE WHEN form = 'sequence' AND json_type(j, '$.features') = 'ARRAY' THEN json_array_length(j, '$.features') ELSE -1 END AS n_maps,
        CASE WHEN form = 'single' AND json_type(j, '$.features') = 'OBJECT' THEN [json_extract(j, '$.features')]
             WHEN form = 'sequence' AND json_type(j, '$.features') = 'ARRAY' THEN json_extract(j, '$.features[*]') END AS maps,
        CASE WHEN form = 'single' THEN j ->> '$.timestamp_utc'
             WHEN form = 'sequence' THEN json_extract_string(j, '$.timestamps_utc[' || CAST(json_array_length(j, '$.timestamps_utc') - 1 AS VARCHAR) || ']') END AS origin_text
    FROM g
),
k AS (
    SELECT *,
        list_transform(coalesce(maps, []::JSON[]), lambda m: CASE WHEN json_type(m) = 'OBJECT' THEN json_keys(m) ELSE []::VARCHAR[] END) AS keys,
        ['air_temp', 'wind_speed_100m', 'zenith', 'azimuth', 'cs_ghi', 'cs_dni', 'cs_dhi', 'k_t', 'is_night', 'ghi_lag1', 'ghi_lag4', 'ghi_lag12', 'dni_lag1', 'dni_lag4', 'dni_lag12', 'dhi_lag1', 'dhi_lag4', 'dhi_lag12', 'k_t_lag1', 'k_t_lag4', 'k_t_lag12', 'air_temp_lag1', 'air_temp_lag4', 'air_temp_lag12', 'wind_speed_100m_lag1', 'wind_speed_100m_lag4', 'wind_speed_100m_lag12', 'ghi_roll4', 'ghi_roll12', 'dni_roll4', 'dni_roll12', 'dhi_roll4', 'dhi_roll12', 'k_t_roll4', 'k_t_roll12', 'air_temp_roll4', 'air_temp_roll12', 'wind_speed_100m_roll4', 'wind_speed_100m_roll12', 'hour_sin', 'hour_cos', 'doy_sin', 'doy_cos'] AS required
    FROM h
),
r AS (
    SELECT *,
        CASE WHEN j IS NULL THEN 'invalid_json'
             WHEN has_one AND has_seq THEN 'both_forms'
             WHEN NOT has_one AND NOT has_seq THEN 'no_form'
             WHEN form = 'sequence' AND n_stamps <> n_maps THEN 'length_mismatch'
             WHEN form = 'sequence' AND n_stamps < 24 THEN 'sequence_too_short'
             WHEN form = 'single' AND maps IS NULL THEN 'missing_features'
             WHEN len(keys) = 0 OR list_bool_or(list_transform(keys, lambda ks: len(list_filter(required, lambda q: NOT list_contains(ks, q))) > 0)) THEN 'missing_features'
        END AS reason,
        CASE WHEN form IS NOT NULL THEN list_sort(list_distinct(list_filter(required, lambda q: NOT list_contains(coalesce(keys[-1], []::VARCHAR[]), q)))) END AS missing,
        CASE WHEN regexp_full_match(origin_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|\+00:00)') THEN TRY_CAST(origin_text AS TIMESTAMPTZ) END AS origin
    FROM k
),
ok AS (SELECT received_at, json_extract(j, '$.features') AS fm FROM r WHERE reason IS NULL AND form = 'single'),
long AS (
    SELECT to_timestamp(floor(epoch(received_at) / 300) * 300) AS window_start, u.feature, TRY_CAST(fm ->> ('$.' || u.feature) AS DOUBLE) AS value
    FROM ok, (VALUES ('k_t'), ('ghi_lag1'), ('zenith')) u(feature)
)
SELECT window_start, feature, avg(value) AS mean, count(*) AS count FROM long WHERE value IS NOT NULL GROUP BY ALL
