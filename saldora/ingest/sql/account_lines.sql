-- The good lines of the account feed, typed.
-- uses: checked_lines
SELECT delivery, file_no, line_no,
       cells['data_actual_date']::DATE AS data_actual_date,
       cells['data_actual_end_date']::DATE AS data_actual_end_date,
       cells['account_rk']::BIGINT AS account_rk,
       cells['account_number'] AS account_number,
       cells['char_type'] AS char_type,
       cells['currency_rk']::BIGINT AS currency_rk,
       cells['currency_code'] AS currency_code
FROM checked_lines WHERE feed = 'md_account_d' AND reason IS NULL
