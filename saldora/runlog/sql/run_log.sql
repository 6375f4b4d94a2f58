WITH events AS (
    SELECT * FROM etl_log_events WHERE logged_at IS NOT NULL AND status IN ('STARTED', 'SUCCESS', 'FAILED')
), runs AS (
    SELECT run_id, min(table_name) AS table_name, min(logged_at) FILTER (status = 'STARTED') AS start_time
    FROM events GROUP BY ALL
), closing AS (
    SELECT * FROM events WHERE status <> 'STARTED'
    QUALIFY row_number() OVER (
        PARTITION BY run_id ORDER BY logged_at DESC, status, rows_loaded DESC NULLS LAST, message DESC NULLS LAST) = 1
)
SELECT run_id, runs.table_name, coalesce(status, 'STARTED') AS status, rows_loaded, start_time,
       logged_at AS end_time, message
FROM runs LEFT JOIN closing USING (run_id)
