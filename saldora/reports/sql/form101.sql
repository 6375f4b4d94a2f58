-- uses: form101_periods
SELECT * FROM form101_periods WHERE to_date = DATE '2018-01-31'
