-- uses: legs
WITH days AS (
    SELECT account_rk, oper_date AS on_date, coalesce(sum(abs(amount)), 0)::DECIMAL(23, 8) AS gross FROM legs GROUP BY ALL
)
SELECT d.account_rk, d.on_date, d.gross, count(*) AS baseline_days, sum(past.gross)::DECIMAL(23, 8) AS baseline_total
FROM days AS d JOIN days AS past ON past.account_rk = d.account_rk AND d.on_date - past.on_date BETWEEN 1 AND 30
GROUP BY d.account_rk, d.on_date, d.gross
HAVING baseline_days >= 5 AND baseline_total > 0 AND d.gross * baseline_days > 10 * baseline_total
