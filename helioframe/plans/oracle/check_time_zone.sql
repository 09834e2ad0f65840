-- Raw rows per site whose time text has no zone or is not a date-time at all.
WITH s AS (
    SELECT site_id, source_file, line_no,
        CASE WHEN regexp_full_match(period_end, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|\+00:00)') AND TRY_CAST(period_end AS TIMESTAMPTZ) IS NOT NULL THEN 'ok'
             WHEN regexp_full_match(period_end, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') AND TRY_CAST(period_end AS TIMESTAMP) IS NOT NULL THEN 'naive'
             ELSE 'bad' END AS st
    FROM readings
),
first_bad AS (
    SELECT site_id, source_file, line_no FROM s WHERE st <> 'ok'
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY source_file, line_no) = 1
),
counts AS (
    SELECT site_id, count(*) FILTER (WHERE st = 'naive') AS n_naive, count(*) FILTER (WHERE st = 'bad') AS n_unparseable
    FROM s GROUP BY site_id
)
SELECT c.site_id, c.n_naive, c.n_unparseable, f.source_file AS first_bad_file, f.line_no AS first_bad_line
FROM counts c LEFT JOIN first_bad f USING (site_id)
