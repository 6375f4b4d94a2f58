SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, count(*) AS copies,
       count(DISTINCT loaded_at) AS load_times, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM ft_posting_f GROUP BY ALL HAVING copies > 1
