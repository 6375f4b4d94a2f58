-- uses: quarter_balances
WITH increases AS (
    SELECT b.account_rk, closing.balance_out, DATE '2018-03-31' - b.on_date AS age,
           greatest(b.balance_out - coalesce(eve.balance_out, 0), 0) AS increase
    FROM quarter_balances AS b
    JOIN quarter_balances AS closing ON closing.account_rk = b.account_rk AND closing.on_date = DATE '2018-03-31'
    LEFT JOIN quarter_balances AS eve ON eve.account_rk = b.account_rk AND eve.on_date = b.on_date - 1
    WHERE b.on_date >= DATE '2018-01-01' AND closing.balance_out > 0
), taken AS (
    SELECT *, least(increase, greatest(balance_out - sum(increase) OVER (PARTITION BY account_rk ORDER BY age) + increase, 0))
              AS took
    FROM increases
)
SELECT account_rk, balance_out, sum(if(age <= 7, took, 0))::DECIMAL(23, 8) AS age_0_7,
       sum(if(age BETWEEN 8 AND 30, took, 0))::DECIMAL(23, 8) AS age_8_30,
       sum(if(age BETWEEN 31 AND 89, took, 0))::DECIMAL(23, 8) AS age_31_89,
       (balance_out - sum(took))::DECIMAL(23, 8) AS older
FROM taken GROUP BY account_rk, balance_out
