-- For four report periods: every account open at some time in one, as on its last open day, with its figures.
-- uses: account_days, account_turnover, quarter_balances
WITH periods(from_date, to_date) AS (
    VALUES (DATE '2018-01-01', DATE '2018-01-31'), (DATE '2018-01-01', DATE '2018-02-14'),
           (DATE '2018-02-01', DATE '2018-02-28'), (DATE '2018-03-01', DATE '2018-03-31')
), accounts AS (
    SELECT from_date, to_date, account_rk, ledger_account, char_type AS characteristic, currency_code, is_rouble,
           on_date < to_date AS closed
    FROM periods JOIN account_days ON on_date BETWEEN from_date AND to_date
    QUALIFY row_number() OVER (PARTITION BY from_date, to_date, account_rk ORDER BY on_date DESC) = 1
), turnover AS (
    SELECT from_date, to_date, account_rk, sum(debet_amount_rub) AS debit, sum(credit_amount_rub) AS credit,
           count(*) AS days
    FROM periods JOIN account_turnover ON on_date BETWEEN from_date AND to_date
    GROUP BY ALL
)
SELECT a.*,
       coalesce(opening.balance_out_rub, 0)::DECIMAL(23, 8) AS balance_in,
       coalesce(debit, 0)::DECIMAL(23, 8) AS turn_deb,
       coalesce(credit, 0)::DECIMAL(23, 8) AS turn_cre,
       coalesce(closing.balance_out_rub, 0)::DECIMAL(23, 8) AS balance_out,
       coalesce(days, 0) AS turnover_days
FROM accounts AS a
LEFT JOIN turnover USING (from_date, to_date, account_rk)
LEFT JOIN quarter_balances AS opening ON opening.account_rk = a.account_rk AND opening.on_date = a.from_date - 1
LEFT JOIN quarter_balances AS closing ON closing.account_rk = a.account_rk AND closing.on_date = a.to_date
