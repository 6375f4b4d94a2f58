-- uses: account_days, currency_days, quarter_balances, quoted_rates
WITH positions AS (
    SELECT on_date, currency_rk, code_iso_char,
           sum(if(debit_sign = 1, balance_out, 0))::DECIMAL(23, 8) AS assets,
           sum(if(debit_sign = -1, balance_out, 0))::DECIMAL(23, 8) AS liabilities,
           sum(debit_sign * balance_out)::DECIMAL(23, 8) AS net_position
    FROM quarter_balances JOIN account_days USING (on_date, account_rk) LEFT JOIN currency_days USING (on_date, currency_rk)
    WHERE on_date >= DATE '2018-01-01' AND NOT is_rouble AND debit_sign <> 0
    GROUP BY ALL
)
SELECT p.*, round(net_position * rate, 8)::DECIMAL(23, 8) AS net_position_rub
FROM positions AS p ASOF LEFT JOIN quoted_rates AS r ON r.currency_rk = p.currency_rk AND p.on_date >= r.quoted_on
