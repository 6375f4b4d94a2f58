-- uses: account_days
WITH rated AS (
    SELECT a.*, r.reduced_cource
    FROM account_days AS a
    LEFT JOIN md_exchange_rate_d AS r ON r.currency_rk = a.currency_rk AND r.data_actual_date = a.on_date
)
SELECT date_trunc('month', oper_date)::DATE AS month,
       coalesce(d.ledger_account, 'unknown') AS debet_ledger, coalesce(c.ledger_account, 'unknown') AS credit_ledger,
       count(*) AS postings,
       coalesce(sum(round(debet_amount * coalesce(d.reduced_cource, 1)::DECIMAL(14, 8), 8)), 0)::DECIMAL(23, 8)
           AS debet_rub,
       coalesce(sum(round(credit_amount * coalesce(c.reduced_cource, 1)::DECIMAL(14, 8), 8)), 0)::DECIMAL(23, 8)
           AS credit_rub
FROM ft_posting_f
LEFT JOIN rated AS d ON d.account_rk = debet_account_rk AND d.on_date = oper_date
LEFT JOIN rated AS c ON c.account_rk = credit_account_rk AND c.on_date = oper_date
GROUP BY ALL
