-- Every way of rounding a row's four figures down or up is listed, and the best that still balances is kept.
-- uses: form101
WITH parts AS (
    SELECT ledger_account, characteristic, 'rub' AS part,
           [balance_in_rub, turn_deb_rub, turn_cre_rub, balance_out_rub] AS amounts FROM form101
    UNION ALL
    SELECT ledger_account, characteristic, 'val', [balance_in_val, turn_deb_val, turn_cre_val, balance_out_val] FROM form101
), figures AS (
    SELECT ledger_account, characteristic, part, choice, place, amounts[place] AS amount,
           CASE characteristic WHEN 'А' THEN [1, 1, -1, -1] WHEN 'П' THEN [1, -1, 1, -1] END[place] AS sign,
           (amount % 1000 + 1000) % 1000 AS excess,
           (amount - excess)::BIGINT // 1000 + if(excess > 0, choice >> (place - 1) & 1, 0) AS thousands,
           thousands <> round(amount, -3)::BIGINT // 1000 AS adjusted
    FROM parts, range(16) AS choices(choice), range(1, 5) AS places(place)
), chosen AS (
    SELECT ledger_account, characteristic, part, list(thousands ORDER BY place) AS rounded,
           count(*) FILTER (adjusted) AS adjustments
    FROM figures
    GROUP BY ledger_account, characteristic, part, choice
    HAVING sum(sign * thousands) = 0 OR sum(sign * amount) IS DISTINCT FROM 0
    QUALIFY row_number() OVER (
        PARTITION BY ledger_account, characteristic, part
        ORDER BY count(*) FILTER (adjusted AND place IN (1, 4)), count(*) FILTER (adjusted),
                 sum(abs(thousands * 1000 - amount)), choice) = 1
)
SELECT from_date, to_date, chapter, ledger_account, characteristic,
       r.rounded[1] AS balance_in_rub, v.rounded[1] AS balance_in_val, r.rounded[1] + v.rounded[1] AS balance_in_total,
       r.rounded[2] AS turn_deb_rub, v.rounded[2] AS turn_deb_val, r.rounded[2] + v.rounded[2] AS turn_deb_total,
       r.rounded[3] AS turn_cre_rub, v.rounded[3] AS turn_cre_val, r.rounded[3] + v.rounded[3] AS turn_cre_total,
       r.rounded[4] AS balance_out_rub, v.rounded[4] AS balance_out_val, r.rounded[4] + v.rounded[4] AS balance_out_total,
       r.adjustments + v.adjustments AS figures_adjusted
FROM form101
JOIN (FROM chosen WHERE part = 'rub') AS r USING (ledger_account, characteristic)
JOIN (FROM chosen WHERE part = 'val') AS v USING (ledger_account, characteristic)
