-- Credit and debit sums per day and account, with the currency of the version in force.
-- uses: account_days
SELECT on_date, account_rk, currency_rk,
       coalesce(credits.amount, 0)::DECIMAL(23, 8) AS credit_amount,
       coalesce(debits.amount, 0)::DECIMAL(23, 8) AS debet_amount
FROM (SELECT oper_date AS on_date, credit_account_rk AS account_rk, sum(credit_amount) AS amount
      FROM ft_posting_f GROUP BY ALL) AS credits
FULL JOIN (SELECT oper_date AS on_date, debet_account_rk AS account_rk, sum(debet_amount) AS amount
           FROM ft_posting_f GROUP BY ALL) AS debits USING (on_date, account_rk)
LEFT JOIN account_days USING (on_date, account_rk)
