-- The old balance is the new one less what late postings added since the account's last gap.
-- uses: legs, account_turnover, account_balance_range
WITH on_time AS (
    SELECT oper_date AS on_date, account_rk,
           coalesce(sum(amount) FILTER (side = 'debet' AND loaded_at < TIMESTAMP '2018-02-01'), 0)::DECIMAL(23, 8) AS debit,
           coalesce(sum(amount) FILTER (side = 'credit' AND loaded_at < TIMESTAMP '2018-02-01'), 0)::DECIMAL(23, 8) AS credit
    FROM legs GROUP BY ALL
), added AS (
    SELECT b.*, coalesce(r.reduced_cource, 1)::DECIMAL(14, 8) AS rate,
           coalesce(debit_sign * (debet_amount - credit_amount - debit + credit), 0) AS own,
           coalesce(debit_sign * (debet_amount_rub - credit_amount_rub - round(debit * rate, 8) + round(credit * rate, 8)), 0)
               AS roubles,
           b.on_date - (row_number() OVER (PARTITION BY b.account_rk ORDER BY b.on_date))::INTEGER AS run
    FROM account_balance_range AS b
    JOIN account_days AS a USING (on_date, account_rk)
    LEFT JOIN account_turnover USING (on_date, account_rk)
    LEFT JOIN on_time USING (on_date, account_rk)
    LEFT JOIN md_exchange_rate_d AS r ON r.currency_rk = a.currency_rk AND r.data_actual_date = b.on_date
    WHERE b.on_date >= DATE '2018-01-01'
)
SELECT on_date, account_rk,
       (balance_out - sum(own) OVER so_far)::DECIMAL(23, 8) AS old_balance_out,
       (balance_out_rub - sum(roubles) OVER so_far)::DECIMAL(23, 8) AS old_balance_out_rub,
       balance_out, balance_out_rub
FROM added
WINDOW so_far AS (PARTITION BY account_rk, run ORDER BY on_date)
QUALIFY old_balance_out <> balance_out OR old_balance_out_rub <> balance_out_rub
