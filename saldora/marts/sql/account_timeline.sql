WITH cuts AS (
    SELECT account_rk, data_actual_date AS cut FROM md_account_d
    UNION SELECT account_rk, data_actual_end_date + 1 FROM md_account_d
), stretches AS (
    SELECT account_rk, cut, lead(cut) OVER (PARTITION BY account_rk ORDER BY cut) - 1 AS last_day FROM cuts
), governed AS (
    SELECT s.*, account_number, char_type, currency_rk, currency_code
    FROM stretches AS s
    JOIN md_account_d AS a ON a.account_rk = s.account_rk AND cut BETWEEN data_actual_date AND data_actual_end_date
    QUALIFY row_number() OVER (PARTITION BY s.account_rk, cut ORDER BY data_actual_date DESC) = 1
), islands AS (
    SELECT *, last_day - (sum(last_day - cut + 1) OVER (
        PARTITION BY account_rk, account_number, char_type, currency_rk, currency_code ORDER BY cut))::INTEGER AS island
    FROM governed
)
SELECT account_rk, min(cut) AS valid_from, max(last_day) AS valid_to,
       account_number, char_type, currency_rk, currency_code
FROM islands
GROUP BY account_rk, island, account_number, char_type, currency_rk, currency_code
