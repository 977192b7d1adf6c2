-- What each daily run finds at each feed's path, and what it does about it.
-- uses: upload_findings
WITH runs AS (
    SELECT DISTINCT ((uploaded_at AT TIME ZONE 'UTC') + INTERVAL 20 HOUR - INTERVAL 1 MICROSECOND)::DATE AS run_date
    FROM landing_files
), seen AS (
    SELECT run_date, feed_order, l.table_name, u.* EXCLUDE (table_name)
    FROM runs CROSS JOIN feed_layouts l
    LEFT JOIN upload_findings u
        ON u.file_path = l.file_path AND (uploaded_at AT TIME ZONE 'UTC') <= run_date + INTERVAL 4 HOUR
    QUALIFY row_number() OVER (PARTITION BY run_date, feed_order ORDER BY uploaded_at DESC, file_id DESC) = 1
), reached AS (
    SELECT *, coalesce(min(feed_order) FILTER (bad_lines > 0) OVER (PARTITION BY run_date), 7) AS stops_at FROM seen
)
SELECT *, CASE WHEN feed_order > stops_at THEN 'skipped'
               WHEN file_id IS NULL THEN 'absent'
               WHEN feed_order = stops_at THEN 'failed'
               WHEN run_date > min(run_date) FILTER (feed_order < stops_at) OVER (PARTITION BY table_name, content)
                   THEN 'unchanged'
               ELSE 'loaded' END AS status,
       if(status = 'loaded', data_lines, 0) AS rows_loaded
FROM reached
