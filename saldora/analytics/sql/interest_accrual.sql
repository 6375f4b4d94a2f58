-- Amounts and rates are whole numbers of their last place here, so that the division is exact.
-- uses: quarter_balances, account_days, quarter_days
WITH tiers AS (
    SELECT on_date, ledger_account::VARCHAR AS ledger_account, currency_rk, tier_from, annual_rate
    FROM quarter_days
    JOIN md_interest_rate_d AS r ON on_date BETWEEN data_actual_date AND coalesce(data_actual_end_date, DATE '9999-12-31')
    QUALIFY data_actual_date = max(data_actual_date) OVER (PARTITION BY on_date, r.ledger_account, currency_rk)
), rated AS (
    SELECT b.account_rk, b.on_date, a.currency_rk,
           (balance_out * 100000000)::HUGEINT * (annual_rate::DECIMAL(23, 8) * 100000000)::HUGEINT AS yearly
    FROM quarter_balances AS b
    JOIN account_days AS a USING (on_date, account_rk)
    LEFT JOIN tiers AS t
        ON t.on_date = b.on_date AND t.ledger_account = a.ledger_account AND t.currency_rk = a.currency_rk
        AND tier_from <= if(balance_out > 0, balance_out, NULL)
    WHERE b.on_date >= DATE '2018-01-01'
    QUALIFY row_number() OVER (PARTITION BY b.account_rk, b.on_date ORDER BY tier_from DESC) = 1
)
SELECT account_rk, date_trunc('month', on_date)::DATE AS month, currency_rk, count(*) AS days, count(yearly) AS rated_days,
       (coalesce(sum(sign(yearly) * ((2 * abs(yearly) + 36500000000) // 73000000000)), 0)::DECIMAL(28, 0) * 0.00000001)
           ::DECIMAL(23, 8) AS interest
FROM rated
GROUP BY ALL
