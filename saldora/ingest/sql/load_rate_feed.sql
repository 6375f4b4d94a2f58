-- uses: rate_lines, last_accepted
SELECT * EXCLUDE (delivery, file_no, line_no), count(*) OVER same_key - 1 AS repeats_dropped
FROM rate_lines
WHERE delivery = (SELECT delivery FROM last_accepted WHERE feed = 'md_exchange_rate_d')
WINDOW same_key AS (PARTITION BY data_actual_date, currency_rk)
QUALIFY row_number() OVER (same_key ORDER BY file_no, line_no) = 1
