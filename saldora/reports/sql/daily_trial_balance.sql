-- uses: account_days, account_turnover, quarter_balances
SELECT a.on_date, ledger_account, char_type AS characteristic, count(*) AS accounts,
       coalesce(sum(eve.balance_out_rub), 0)::DECIMAL(23, 8) AS balance_in_total,
       coalesce(sum(debet_amount_rub), 0)::DECIMAL(23, 8) AS turn_deb_total,
       coalesce(sum(credit_amount_rub), 0)::DECIMAL(23, 8) AS turn_cre_total,
       sum(closing.balance_out_rub)::DECIMAL(23, 8) AS balance_out_total
FROM account_days AS a
JOIN quarter_balances AS closing USING (on_date, account_rk)
LEFT JOIN account_turnover USING (on_date, account_rk)
LEFT JOIN quarter_balances AS eve ON eve.account_rk = a.account_rk AND eve.on_date = a.on_date - 1
WHERE a.on_date >= DATE '2018-01-01' AND ledger_account IN (SELECT ledger_account::VARCHAR FROM md_ledger_account_s)
GROUP BY ALL
