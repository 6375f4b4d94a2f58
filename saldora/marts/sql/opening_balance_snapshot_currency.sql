-- uses: opening_balance
SELECT on_date, account_rk, s.balance_out, s.roubles AS balance_out_rub,
       (s.roubles - o.balance_out_rub)::DECIMAL(23, 8) AS difference_rub
FROM (SELECT b.*, round(b.balance_out * coalesce(r.reduced_cource, 1)::DECIMAL(14, 8), 8)::DECIMAL(23, 8) AS roubles
      FROM ft_balance_f AS b
      LEFT JOIN md_exchange_rate_d AS r ON r.currency_rk = b.currency_rk AND r.data_actual_date = b.on_date) AS s
JOIN opening_balance AS o USING (on_date, account_rk)
