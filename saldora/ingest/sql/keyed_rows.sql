-- The rows of the five keyed tables, which have no delivery, and the first good line of each delivery and key.
-- uses: account_lines, currency_lines, rate_lines, chart_lines, balance_lines
WITH offered AS (
    SELECT 'md_account_d' AS feed, delivery, file_no, line_no,
           concat_ws('/', data_actual_date, account_rk) AS row_key,
           row(*COLUMNS(* EXCLUDE (delivery, file_no, line_no)))::VARCHAR AS content
    FROM (FROM md_account_d UNION ALL BY NAME FROM account_lines)
    UNION ALL
    SELECT 'md_currency_d' AS feed, delivery, file_no, line_no,
           concat_ws('/', currency_rk, data_actual_date) AS row_key,
           row(*COLUMNS(* EXCLUDE (delivery, file_no, line_no)))::VARCHAR AS content
    FROM (FROM md_currency_d UNION ALL BY NAME FROM currency_lines)
    UNION ALL
    SELECT 'md_exchange_rate_d' AS feed, delivery, file_no, line_no,
           concat_ws('/', data_actual_date, currency_rk) AS row_key,
           row(*COLUMNS(* EXCLUDE (delivery, file_no, line_no)))::VARCHAR AS content
    FROM (FROM md_exchange_rate_d UNION ALL BY NAME FROM rate_lines)
    UNION ALL
    SELECT 'md_ledger_account_s' AS feed, delivery, file_no, line_no,
           concat_ws('/', ledger_account, start_date) AS row_key,
           row(*COLUMNS(* EXCLUDE (delivery, file_no, line_no)))::VARCHAR AS content
    FROM (FROM md_ledger_account_s UNION ALL BY NAME FROM chart_lines)
    UNION ALL
    SELECT 'ft_balance_f' AS feed, delivery, file_no, line_no,
           concat_ws('/', on_date, account_rk) AS row_key,
           row(*COLUMNS(* EXCLUDE (delivery, file_no, line_no)))::VARCHAR AS content
    FROM (FROM ft_balance_f UNION ALL BY NAME FROM balance_lines)
)
SELECT * FROM offered QUALIFY row_number() OVER (PARTITION BY feed, delivery, row_key ORDER BY file_no, line_no) = 1
