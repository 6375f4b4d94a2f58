-- The good lines of the rate feed, typed.
-- uses: checked_lines
SELECT delivery, file_no, line_no,
       cells['data_actual_date']::DATE AS data_actual_date,
       cells['data_actual_end_date']::DATE AS data_actual_end_date,
       cells['currency_rk']::BIGINT AS currency_rk,
       cells['reduced_cource']::DECIMAL(14, 8) AS reduced_cource,
       cells['code_iso_num'] AS code_iso_num
FROM checked_lines WHERE feed = 'md_exchange_rate_d' AND reason IS NULL
