-- uses: quarter_balances
SELECT account_rk, on_date AS last_date,
       (SELECT min(on_date) FROM quarter_balances AS later
        WHERE later.account_rk = b.account_rk AND later.on_date > b.on_date) AS reopened_on,
       balance_out, balance_out_rub
FROM quarter_balances AS b
ANTI JOIN quarter_balances AS morrow ON morrow.account_rk = b.account_rk AND morrow.on_date = b.on_date + 1
WHERE on_date < DATE '2018-03-31' AND (balance_out <> 0 OR balance_out_rub <> 0)
