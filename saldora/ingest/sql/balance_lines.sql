-- The good lines of the balance feed, typed.
-- uses: checked_lines
SELECT delivery, file_no, line_no,
       cells['on_date']::DATE AS on_date,
       cells['account_rk']::BIGINT AS account_rk,
       cells['currency_rk']::BIGINT AS currency_rk,
       cells['balance_out']::DECIMAL(23, 8) AS balance_out
FROM checked_lines WHERE feed = 'ft_balance_f' AND reason IS NULL
