-- uses: legs
WITH last_runs AS (
    SELECT message, max(logged_at) AS last_run_at FROM etl_log_events
    WHERE status = 'SUCCESS' AND lower(table_name) = 'dm.dm_account_turnover_f' GROUP BY ALL
), dates AS (
    SELECT oper_date, last_run_at,
           count(*) FILTER (side = 'debet' AND coalesce(loaded_at > last_run_at, true)) AS missed_postings,
           count(DISTINCT account_rk) FILTER (coalesce(loaded_at > last_run_at, true)) AS missed_accounts
    FROM legs LEFT JOIN last_runs ON message = 'computed for ' || oper_date::VARCHAR
    GROUP BY ALL
)
SELECT *, bool_or(missed_postings > 0) OVER (ORDER BY oper_date) AS balances_stale FROM dates
