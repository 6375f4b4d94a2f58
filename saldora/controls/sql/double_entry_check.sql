-- uses: account_days, account_turnover
WITH classed AS (
    SELECT oper_date, CASE WHEN debet_amount IS NULL OR credit_amount IS NULL THEN 1
                           WHEN d.account_rk IS NULL OR c.account_rk IS NULL THEN 2
                           WHEN d.currency_rk <> c.currency_rk THEN 3
                           WHEN debet_amount <> credit_amount THEN 4 ELSE 5 END AS class
    FROM ft_posting_f
    LEFT JOIN account_days AS d ON d.account_rk = debet_account_rk AND d.on_date = oper_date
    LEFT JOIN account_days AS c ON c.account_rk = credit_account_rk AND c.on_date = oper_date
), sums AS (
    SELECT on_date AS oper_date, sum(debet_amount_rub)::DECIMAL(23, 8) AS debet_rub,
           sum(credit_amount_rub)::DECIMAL(23, 8) AS credit_rub
    FROM account_turnover GROUP BY ALL
)
SELECT oper_date, count(*) AS postings, count(*) FILTER (class = 1) AS missing_amount,
       count(*) FILTER (class = 2) AS no_version, count(*) FILTER (class = 3) AS cross_currency,
       count(*) FILTER (class = 4) AS unequal, count(*) FILTER (class = 5) AS balanced,
       debet_rub, credit_rub, (debet_rub - credit_rub)::DECIMAL(23, 8) AS imbalance_rub
FROM classed JOIN sums USING (oper_date) GROUP BY ALL
