-- uses: account_days, account_turnover, quoted_rates
WITH gross AS (
    SELECT on_date, currency_rk, count(*) AS accounts, sum(credit_amount + debet_amount)::DECIMAL(23, 8) AS gross_amount
    FROM account_turnover JOIN account_days USING (on_date, account_rk) WHERE NOT is_rouble GROUP BY ALL
)
SELECT g.*, rate AS last_rate, quoted_on AS last_rate_date,
       round(gross_amount * (rate - 1)::DECIMAL(15, 8), 8)::DECIMAL(23, 8) AS misstated_rub
FROM gross AS g ASOF LEFT JOIN quoted_rates AS r ON r.currency_rk = g.currency_rk AND g.on_date >= r.quoted_on
WHERE quoted_on IS DISTINCT FROM on_date
