-- Postings that move a positive amount between two accounts, counted per day and direction.
SELECT oper_date, debet_account_rk AS payer, credit_account_rk AS payee, count(*) AS postings
FROM ft_posting_f WHERE debet_amount > 0 AND debet_account_rk <> credit_account_rk GROUP BY ALL
