-- uses: load_verdicts
WITH outcomes AS (
    SELECT *, if(place > min(place) FILTER (verdict = 'REJECTED') OVER (PARTITION BY delivery), 'SKIPPED', verdict)
              AS outcome
    FROM load_verdicts
)
SELECT delivery, feed, outcome, if(outcome = 'LOADED', row_count, 0) AS rows_loaded,
       coalesce(arg_max(row_count, delivery) FILTER (outcome = 'LOADED') OVER (PARTITION BY feed ORDER BY delivery), 0)
           AS table_rows
FROM outcomes
