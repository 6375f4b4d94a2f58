WITH numbered AS (
    SELECT debet_account_rk, credit_account_rk, debet_amount, credit_amount,
           row_number() OVER (PARTITION BY debet_account_rk, credit_account_rk, debet_amount, credit_amount
                              ORDER BY oper_date) AS pair_no,
           oper_date
    FROM ft_posting_f
)
SELECT p.*, m.oper_date AS mirror_date
FROM numbered AS p
JOIN numbered AS m ON m.debet_account_rk = p.credit_account_rk AND m.credit_account_rk = p.debet_account_rk
                  AND m.debet_amount = p.credit_amount AND m.credit_amount = p.debet_amount AND m.pair_no = p.pair_no
WHERE p.debet_account_rk < p.credit_account_rk
