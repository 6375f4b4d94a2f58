-- uses: legs, account_days
WITH found(problem, account_rk, dated) AS (
    SELECT 'leg_unknown_account', account_rk, oper_date FROM legs ANTI JOIN md_account_d USING (account_rk)
    UNION ALL
    SELECT 'leg_outside_validity', l.account_rk, oper_date
    FROM legs AS l SEMI JOIN md_account_d USING (account_rk)
    ANTI JOIN account_days AS a ON a.account_rk = l.account_rk AND a.on_date = l.oper_date
    UNION ALL
    SELECT 'balance_unknown_account', account_rk, on_date FROM ft_balance_f ANTI JOIN md_account_d USING (account_rk)
    UNION ALL
    SELECT 'version_unknown_ledger', account_rk, data_actual_date FROM md_account_d
    WHERE left(account_number, 5) NOT IN (SELECT ledger_account::VARCHAR FROM md_ledger_account_s)
    UNION ALL
    SELECT 'version_unknown_currency', account_rk, data_actual_date FROM md_account_d
    WHERE currency_rk NOT IN (SELECT currency_rk FROM md_currency_d)
)
SELECT problem, account_rk, count(*) AS cases, min(dated) AS first_date, max(dated) AS last_date FROM found GROUP BY ALL
