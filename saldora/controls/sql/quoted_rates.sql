-- The rate rows that have a value.
SELECT currency_rk, data_actual_date AS quoted_on, reduced_cource AS rate
FROM md_exchange_rate_d WHERE reduced_cource IS NOT NULL
