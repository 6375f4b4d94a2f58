-- uses: balance_lines
WITH winners AS (
    SELECT * FROM balance_lines
    QUALIFY row_number() OVER (PARTITION BY on_date, account_rk ORDER BY delivery DESC, file_no, line_no) = 1
)
SELECT on_date, account_rk,
       if(delivery IS NULL, s.currency_rk, w.currency_rk) AS currency_rk,
       if(delivery IS NULL, s.balance_out, w.balance_out) AS balance_out,
       CASE WHEN delivery IS NULL THEN 'kept' WHEN s.account_rk IS NULL THEN 'inserted'
            WHEN s.currency_rk IS DISTINCT FROM w.currency_rk OR s.balance_out IS DISTINCT FROM w.balance_out THEN 'updated'
            ELSE 'unchanged' END AS action
FROM ft_balance_f AS s FULL JOIN winners AS w USING (on_date, account_rk)
