-- uses: quarter_days, legs
SELECT on_date,
       (SELECT count(DISTINCT account_rk) FROM legs WHERE oper_date = on_date) AS turnover_rows,
       (SELECT count(DISTINCT account_rk) FROM md_account_d
        WHERE on_date BETWEEN data_actual_date AND data_actual_end_date) AS balance_rows
FROM quarter_days WHERE on_date <= DATE '2018-01-31'
