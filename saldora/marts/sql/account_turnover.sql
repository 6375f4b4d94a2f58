-- uses: side_sums
SELECT on_date, account_rk,
       credit_amount, round(credit_amount * rate, 8)::DECIMAL(23, 8) AS credit_amount_rub,
       debet_amount, round(debet_amount * rate, 8)::DECIMAL(23, 8) AS debet_amount_rub
FROM (SELECT s.*, coalesce(r.reduced_cource, 1)::DECIMAL(14, 8) AS rate
      FROM side_sums AS s
      LEFT JOIN md_exchange_rate_d AS r ON r.currency_rk = s.currency_rk AND r.data_actual_date = s.on_date)
