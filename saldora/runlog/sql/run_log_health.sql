-- uses: run_log
WITH runs AS (
    SELECT *, coalesce(lower(table_name), 'unknown') AS target,
           if(status = 'SUCCESS' AND end_time >= start_time, (epoch_us(end_time) - epoch_us(start_time)) / 1e6, NULL)
               AS seconds
    FROM run_log
), islands AS (
    SELECT target, status, row_number() OVER (PARTITION BY target ORDER BY end_time, run_id)
                         - row_number() OVER (PARTITION BY target, status ORDER BY end_time, run_id) AS island
    FROM runs WHERE status <> 'STARTED'
), streaks AS (
    SELECT target, count(*) AS failures FROM islands WHERE status = 'FAILED' GROUP BY target, island
)
SELECT target, count(*) FILTER (status = 'SUCCESS') AS succeeded, count(*) FILTER (status = 'FAILED') AS failed,
       count(*) FILTER (status = 'STARTED') AS unfinished,
       coalesce(sum(rows_loaded) FILTER (status = 'SUCCESS'), 0)::BIGINT AS rows_loaded,
       median(seconds) AS median_seconds, max(seconds) AS max_seconds,
       (SELECT coalesce(max(failures), 0) FROM streaks WHERE streaks.target = runs.target) AS longest_failure_streak
FROM runs GROUP BY target
