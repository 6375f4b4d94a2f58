-- uses: account_days, quarter_balances
SELECT ledger_account,
       (row_number() OVER (PARTITION BY ledger_account ORDER BY abs(balance_out_rub) DESC, account_rk))::INTEGER
           AS position,
       account_rk, balance_out_rub,
       abs(balance_out_rub)::DOUBLE / (sum(abs(balance_out_rub)) OVER (PARTITION BY ledger_account))::DOUBLE AS share
FROM quarter_balances JOIN account_days USING (on_date, account_rk)
WHERE on_date = DATE '2018-01-31' AND balance_out_rub <> 0
QUALIFY position <= 10
