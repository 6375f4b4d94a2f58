-- uses: transfers
WITH RECURSIVE reached AS (
    SELECT payee AS account_rk, min(oper_date) AS arrival, 1 AS hops
    FROM transfers WHERE payer NOT IN (SELECT account_rk FROM md_account_d) GROUP BY payee
    UNION ALL
    SELECT payee, min(oper_date), hops + 1
    FROM reached JOIN transfers ON payer = account_rk AND oper_date > arrival GROUP BY payee, hops
)
SELECT account_rk, min(arrival) AS first_reached, min(hops) AS fewest_hops
FROM reached SEMI JOIN md_account_d USING (account_rk) GROUP BY ALL
