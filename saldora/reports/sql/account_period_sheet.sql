-- uses: period_accounts
SELECT * EXCLUDE (from_date, to_date, is_rouble, closed)
FROM period_accounts
WHERE to_date = DATE '2018-01-31' AND NOT closed
