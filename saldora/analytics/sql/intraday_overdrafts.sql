-- uses: account_statement, quarter_balances
WITH steps AS (
    SELECT s.*, coalesce(lag(balance_after) OVER (PARTITION BY s.account_rk, oper_date ORDER BY entry_no),
                         eve.balance_out, 0) AS balance_before
    FROM account_statement AS s
    LEFT JOIN quarter_balances AS eve ON eve.account_rk = s.account_rk AND eve.on_date = s.oper_date - 1
)
SELECT s.account_rk, oper_date, min(balance_after) AS lowest_balance,
       min(entry_no) FILTER (balance_before >= 0) AS first_entry_no, count(*) AS entries_below, balance_out
FROM steps AS s JOIN quarter_balances AS b ON b.account_rk = s.account_rk AND b.on_date = s.oper_date
WHERE balance_after < 0 AND balance_out >= 0
GROUP BY ALL
HAVING first_entry_no IS NOT NULL
