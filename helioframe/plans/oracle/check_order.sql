-- Raw zoned rows whose time is earlier than the previous row's in file order, per site.
WITH p AS (
    SELECT site_id, source_file, line_no, TRY_CAST(period_end AS TIMESTAMPTZ) AS ts FROM readings
    WHERE regexp_full_match(period_end, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|\+00:00)')
),
o AS (
    SELECT *, ts < lag(ts) OVER (PARTITION BY site_id ORDER BY source_file, line_no) AS bad FROM p
),
first_bad AS (
    SELECT site_id, source_file, line_no FROM o WHERE bad
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY source_file, line_no) = 1
)
SELECT site_id, count(*) FILTER (WHERE bad) AS n_out_of_order, any_value(f.source_file) AS first_bad_file, any_value(f.line_no) AS first_bad_line
FROM o LEFT JOIN first_bad f USING (site_id) GROUP BY site_id
