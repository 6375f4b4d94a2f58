-- The balance mart through the end of the quarter, computed one day after the other.
-- uses: opening_balance, account_turnover, account_days
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT on_date, account_rk,
           coalesce(debit_sign * (debet_amount - credit_amount), 0) AS own,
           coalesce(debit_sign * (debet_amount_rub - credit_amount_rub), 0) AS roubles
    FROM account_days LEFT JOIN account_turnover USING (on_date, account_rk)
    WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
), days AS (
    SELECT m.on_date, m.account_rk,
           (coalesce(o.balance_out, 0) + m.own)::DECIMAL(23, 8) AS balance_out,
           (coalesce(o.balance_out_rub, 0) + m.roubles)::DECIMAL(23, 8) AS balance_out_rub
    FROM moves AS m
    LEFT JOIN opening_balance AS o ON o.account_rk = m.account_rk AND o.on_date = m.on_date - 1
    ANTI JOIN moves AS eve ON eve.account_rk = m.account_rk AND eve.on_date = m.on_date - 1
    UNION ALL
    SELECT m.on_date, m.account_rk,
           (d.balance_out + m.own)::DECIMAL(23, 8), (d.balance_out_rub + m.roubles)::DECIMAL(23, 8)
    FROM days AS d JOIN moves AS m ON m.account_rk = d.account_rk AND m.on_date = d.on_date + 1
)
SELECT * FROM opening_balance UNION ALL SELECT * FROM days
