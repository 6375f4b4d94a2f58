-- uses: account_days, quarter_balances, quoted_rates
WITH booked AS (
    SELECT on_date, account_rk, currency_rk, balance_out, balance_out_rub AS book_rub
    FROM quarter_balances JOIN account_days USING (on_date, account_rk)
    WHERE on_date >= DATE '2018-01-01' AND on_date = last_day(on_date) AND NOT is_rouble
)
SELECT b.*, rate, round(balance_out * rate, 8)::DECIMAL(23, 8) AS market_rub,
       (market_rub - book_rub)::DECIMAL(23, 8) AS revaluation_rub
FROM booked AS b ASOF LEFT JOIN quoted_rates AS r ON r.currency_rk = b.currency_rk AND b.on_date >= r.quoted_on
