-- uses: legs, account_days, quarter_balances
WITH entries AS (
    SELECT l.account_rk,
           row_number() OVER (PARTITION BY l.account_rk
                              ORDER BY oper_date, loaded_at, side, other_account_rk, coalesce(l.amount, 0)) AS entry_no,
           oper_date, side, other_account_rk, coalesce(l.amount, 0)::DECIMAL(23, 8) AS amount,
           debit_sign * if(side = 'debet', 1, -1) AS sign
    FROM legs AS l JOIN account_days AS a ON a.account_rk = l.account_rk AND a.on_date = l.oper_date
    WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
)
SELECT e.* EXCLUDE (sign),
       (coalesce(balance_out, 0) + sum(amount * sign) OVER (PARTITION BY e.account_rk, oper_date ORDER BY entry_no))
           ::DECIMAL(23, 8) AS balance_after
FROM entries AS e LEFT JOIN quarter_balances AS b ON b.account_rk = e.account_rk AND b.on_date = oper_date - 1
