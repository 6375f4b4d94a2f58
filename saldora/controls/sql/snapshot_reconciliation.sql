-- uses: posting_legs_converted
WITH pairs AS (
    SELECT account_rk, on_date, lag(on_date) OVER by_date AS prev_date,
           coalesce(lag(balance_out) OVER by_date, 0) AS earlier, coalesce(balance_out, 0)::DECIMAL(23, 8) AS reported
    FROM ft_balance_f
    WINDOW by_date AS (PARTITION BY account_rk ORDER BY on_date)
    QUALIFY prev_date IS NOT NULL
), explained AS (
    SELECT p.account_rk, on_date, prev_date,
           (any_value(earlier) + coalesce(sum(signed_amount), 0))::DECIMAL(23, 8) AS expected, reported
    FROM pairs AS p
    LEFT JOIN posting_legs_converted AS l ON l.account_rk = p.account_rk AND oper_date > prev_date AND oper_date <= on_date
    GROUP BY ALL
)
SELECT *, (reported - expected)::DECIMAL(23, 8) AS difference FROM explained WHERE reported <> expected
