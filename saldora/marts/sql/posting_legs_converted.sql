-- uses: legs, account_days
SELECT l.oper_date, l.side, l.account_rk, l.other_account_rk, l.amount, a.currency_rk,
       coalesce(r.reduced_cource, 1)::DECIMAL(14, 8) AS rate,
       round(l.amount * rate, 8)::DECIMAL(23, 8) AS amount_rub,
       (l.amount * coalesce(a.debit_sign, 0) * if(l.side = 'debet', 1, -1))::DECIMAL(23, 8) AS signed_amount
FROM legs AS l
LEFT JOIN account_days AS a ON a.account_rk = l.account_rk AND a.on_date = l.oper_date
LEFT JOIN md_exchange_rate_d AS r ON r.currency_rk = a.currency_rk AND r.data_actual_date = l.oper_date
