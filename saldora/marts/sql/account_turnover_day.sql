-- uses: account_turnover
SELECT * FROM account_turnover WHERE on_date = DATE '2018-01-15'
