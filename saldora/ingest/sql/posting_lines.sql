-- The good lines of the posting feed, typed.
-- uses: checked_lines
SELECT delivery, file_no, line_no,
       cells['oper_date']::DATE AS oper_date,
       cells['credit_account_rk']::BIGINT AS credit_account_rk,
       cells['debet_account_rk']::BIGINT AS debet_account_rk,
       cells['credit_amount']::DECIMAL(23, 8) AS credit_amount,
       cells['debet_amount']::DECIMAL(23, 8) AS debet_amount
FROM checked_lines WHERE feed = 'ft_posting_f' AND reason IS NULL
