-- Averages are rounded in whole numbers of the eighth decimal place, since decimal division is not exact here.
-- uses: quarter_balances
WITH months AS (
    SELECT account_rk, date_trunc('month', on_date)::DATE AS month, count(*) AS days,
           (sum(balance_out) * 100000000)::HUGEINT AS own, (sum(balance_out_rub) * 100000000)::HUGEINT AS roubles,
           min(balance_out) AS min_balance, max(balance_out) AS max_balance,
           first(on_date ORDER BY balance_out, on_date) AS min_date
    FROM quarter_balances WHERE on_date >= DATE '2018-01-01' GROUP BY ALL
)
SELECT account_rk, month, days,
       ((sign(own) * ((2 * abs(own) + days) // (2 * days)))::DECIMAL(23, 0) * 0.00000001)::DECIMAL(23, 8) AS avg_balance,
       ((sign(roubles) * ((2 * abs(roubles) + days) // (2 * days)))::DECIMAL(23, 0) * 0.00000001)::DECIMAL(23, 8)
           AS avg_balance_rub,
       min_balance, max_balance, min_date
FROM months
