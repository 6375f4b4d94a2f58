-- The filed amount is the current one less what late postings added to the row's accounts.
-- uses: form101, period_accounts, late_posting_restatement, legs
WITH on_time AS (
    SELECT oper_date AS on_date, account_rk, side, sum(amount)::DECIMAL(23, 8) AS amount
    FROM legs WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31' AND loaded_at < TIMESTAMP '2018-02-01'
    GROUP BY ALL
), added AS (
    SELECT account_rk, 'turn_' || left(side, 3) AS measure,
           -round(amount * coalesce(reduced_cource, 1)::DECIMAL(14, 8), 8) AS amount
    FROM on_time
    LEFT JOIN account_days AS a USING (on_date, account_rk)
    LEFT JOIN md_exchange_rate_d AS r ON r.currency_rk = a.currency_rk AND r.data_actual_date = on_time.on_date
    UNION ALL SELECT account_rk, 'turn_deb', turn_deb FROM period_accounts WHERE to_date = DATE '2018-01-31'
    UNION ALL SELECT account_rk, 'turn_cre', turn_cre FROM period_accounts WHERE to_date = DATE '2018-01-31'
    UNION ALL SELECT account_rk, 'balance_out', balance_out_rub - old_balance_out_rub
              FROM late_posting_restatement WHERE on_date = DATE '2018-01-31'
), differences AS (
    SELECT ledger_account, characteristic, measure || part AS measure, sum(amount)::DECIMAL(23, 8) AS difference
    FROM added
    JOIN (SELECT *, unnest([if(is_rouble, '_rub', '_val'), '_total']) AS part FROM period_accounts) USING (account_rk)
    WHERE to_date = DATE '2018-01-31' AND NOT closed
    GROUP BY ALL
)
SELECT from_date, to_date, ledger_account, characteristic, measure,
       (new_value - difference)::DECIMAL(23, 8) AS old_value, new_value, difference
FROM (UNPIVOT form101 ON COLUMNS('_(rub|val|total)$') INTO NAME measure VALUE new_value)
JOIN differences USING (ledger_account, characteristic, measure)
WHERE difference <> 0
