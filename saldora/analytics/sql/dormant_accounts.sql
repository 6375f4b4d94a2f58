-- uses: legs, quarter_balances
SELECT account_rk,
       (SELECT min(data_actual_date) FROM md_account_d AS a WHERE a.account_rk = b.account_rk) AS opened_on,
       (SELECT max(oper_date) FROM legs AS l WHERE l.account_rk = b.account_rk AND oper_date < DATE '2018-01-31')
           AS last_posting_date,
       balance_out, balance_out_rub
FROM quarter_balances AS b
WHERE on_date = DATE '2018-03-31'
  AND account_rk NOT IN (SELECT account_rk FROM legs WHERE oper_date BETWEEN DATE '2018-01-31' AND DATE '2018-03-31')
