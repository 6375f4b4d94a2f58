-- The account version in force on each day of the quarter, on its eve and on every day with postings.
-- uses: quarter_days
SELECT d.on_date, a.account_rk, a.account_number, left(a.account_number, 5) AS ledger_account, a.char_type,
       a.currency_rk, a.currency_code, a.currency_code IN ('810', '643') AS is_rouble,
       CASE a.char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 ELSE 0 END AS debit_sign
FROM (SELECT on_date FROM quarter_days UNION SELECT DATE '2017-12-31' UNION SELECT oper_date FROM ft_posting_f) AS d
JOIN md_account_d AS a ON d.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
QUALIFY row_number() OVER (PARTITION BY d.on_date, a.account_rk ORDER BY a.data_actual_date DESC) = 1
