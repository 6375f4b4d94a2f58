-- uses: account_days
WITH valued AS (
    SELECT p.*, round(debet_amount * coalesce(reduced_cource, 1)::DECIMAL(14, 8), 8)::DECIMAL(23, 8) AS value_rub
    FROM ft_posting_f AS p
    LEFT JOIN account_days AS a ON a.account_rk = debet_account_rk AND a.on_date = oper_date
    LEFT JOIN md_exchange_rate_d AS r ON r.currency_rk = a.currency_rk AND r.data_actual_date = oper_date
    WHERE value_rub > 0
), running AS (
    SELECT *, sum(value_rub) OVER (ORDER BY oper_date, loaded_at, debet_account_rk, credit_account_rk, debet_amount,
                                            credit_amount NULLS FIRST ROWS UNBOUNDED PRECEDING) AS cumulative
    FROM valued
), draws AS (
    SELECT k::INTEGER AS draw, (2 * draw - 1) * (SELECT sum(value_rub) FROM valued) AS scaled_target
    FROM range(1, 1001) AS numbers(k)
)
SELECT draw, oper_date, debet_account_rk, credit_account_rk, value_rub, cumulative::DECIMAL(23, 8) AS cumulative_rub
FROM draws ASOF JOIN running ON scaled_target <= cumulative * 2000
