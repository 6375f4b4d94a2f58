-- The currency version in force on each day of the quarter.
-- uses: quarter_days
SELECT on_date, currency_rk, code_iso_char
FROM quarter_days
JOIN md_currency_d ON on_date BETWEEN data_actual_date AND coalesce(data_actual_end_date, DATE '9999-12-31')
QUALIFY row_number() OVER (PARTITION BY on_date, currency_rk ORDER BY data_actual_date DESC) = 1
