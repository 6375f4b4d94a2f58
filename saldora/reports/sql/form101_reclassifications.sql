-- uses: quarter_balances, account_days
SELECT b.on_date + 1 AS from_date, b.account_rk, balance_out_rub AS balance_rub,
       eve.ledger_account AS prev_ledger_account, eve.char_type AS prev_characteristic,
       month_end.ledger_account, month_end.char_type AS characteristic
FROM quarter_balances AS b
JOIN account_days AS eve USING (on_date, account_rk)
LEFT JOIN account_days AS month_end
    ON month_end.account_rk = b.account_rk AND month_end.on_date = last_day(b.on_date + 1)
WHERE b.on_date IN (DATE '2018-01-31', DATE '2018-02-28')
  AND (eve.ledger_account, eve.char_type) IS DISTINCT FROM (month_end.ledger_account, month_end.char_type)
  AND balance_out_rub <> 0
  AND EXISTS (FROM md_ledger_account_s AS c
              WHERE c.ledger_account::VARCHAR IN (eve.ledger_account, month_end.ledger_account))
