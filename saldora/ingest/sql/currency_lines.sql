-- The good lines of the currency feed, typed.
-- uses: checked_lines
SELECT delivery, file_no, line_no,
       cells['currency_rk']::BIGINT AS currency_rk,
       cells['data_actual_date']::DATE AS data_actual_date,
       cells['data_actual_end_date']::DATE AS data_actual_end_date,
       cells['currency_code'] AS currency_code,
       cells['code_iso_char'] AS code_iso_char
FROM checked_lines WHERE feed = 'md_currency_d' AND reason IS NULL
