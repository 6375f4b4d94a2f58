WITH versions(table_name, entity_key, start_date, end_date) AS (
    SELECT 'md_account_d', account_rk, data_actual_date, data_actual_end_date FROM md_account_d
    UNION ALL SELECT 'md_currency_d', currency_rk, data_actual_date, data_actual_end_date FROM md_currency_d
    UNION ALL SELECT 'md_exchange_rate_d', currency_rk, data_actual_date, data_actual_end_date FROM md_exchange_rate_d
    UNION ALL SELECT 'md_ledger_account_s', ledger_account, start_date, end_date FROM md_ledger_account_s
), closed AS (
    SELECT *, coalesce(end_date, DATE '9999-12-31') AS ends FROM versions
), compared AS (
    SELECT v.*, (SELECT max(e.ends) FROM closed AS e
                 WHERE e.table_name = v.table_name AND e.entity_key = v.entity_key
                   AND e.start_date < v.start_date AND e.start_date <= e.ends) AS covered
    FROM closed AS v
)
SELECT table_name, entity_key, start_date, end_date,
       CASE WHEN ends < start_date THEN 'inverted' WHEN start_date <= covered THEN 'overlap' ELSE 'gap' END AS problem,
       CASE problem WHEN 'inverted' THEN start_date - ends
                    WHEN 'overlap' THEN least(ends, covered) - start_date + 1
                    ELSE start_date - covered - 1 END AS days
FROM compared
WHERE ends < start_date OR start_date <> covered + 1
