-- Per-site outcome counts, ok ratio, latest scored origin and the model of the latest ok call.
WITH calls AS (
    SELECT * FROM serving_log QUALIFY row_number() OVER (PARTITION BY call_id) = 1
),
latest_ok AS (
    SELECT site_id, model_version, model_type FROM calls WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY logged_at DESC, call_id DESC) = 1
),
counts AS (
    SELECT site_id, count(*) AS n_calls,
        count(*) FILTER (WHERE status = 'ok') AS n_ok,
        count(*) FILTER (WHERE status = 'unprocessable') AS n_unprocessable,
        count(*) FILTER (WHERE status = 'bad_request') AS n_bad_request,
        count(*) FILTER (WHERE status = 'error') AS n_error,
        max(origin_ts) FILTER (WHERE status = 'ok') AS latest_origin
    FROM calls GROUP BY site_id
)
SELECT c.site_id, n_calls, n_ok, n_unprocessable, n_bad_request, n_error, n_ok / n_calls AS ok_ratio, latest_origin,
       CAST(l.model_version AS INTEGER) AS model_version, l.model_type
FROM counts c LEFT JOIN latest_ok l USING (site_id)
