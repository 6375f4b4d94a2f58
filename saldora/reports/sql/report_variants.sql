-- Form 101 of the four periods in its standard form, with closed accounts, and with balances fanned out.
-- uses: period_accounts, chart_days
WITH counted AS (
    SELECT 'standard' AS variant, 1 AS times, * FROM period_accounts WHERE NOT closed
    UNION ALL SELECT 'active', 1, * FROM period_accounts
    UNION ALL SELECT 'fanout', greatest(turnover_days, 1)::INTEGER, * FROM period_accounts WHERE NOT closed
), sums AS (
    SELECT variant, from_date, to_date, chapter, a.ledger_account, a.characteristic,
           sum(if(is_rouble, balance_in * times, 0)) AS balance_in_rub,
           sum(if(is_rouble, 0, balance_in * times)) AS balance_in_val,
           sum(balance_in * times) AS balance_in_total,
           sum(if(is_rouble, turn_deb, 0)) AS turn_deb_rub,
           sum(if(is_rouble, 0, turn_deb)) AS turn_deb_val,
           sum(turn_deb) AS turn_deb_total,
           sum(if(is_rouble, turn_cre, 0)) AS turn_cre_rub,
           sum(if(is_rouble, 0, turn_cre)) AS turn_cre_val,
           sum(turn_cre) AS turn_cre_total,
           sum(if(is_rouble, balance_out * times, 0)) AS balance_out_rub,
           sum(if(is_rouble, 0, balance_out * times)) AS balance_out_val,
           sum(balance_out * times) AS balance_out_total,
           count(*) FILTER (closed) AS closed_accounts
    FROM counted AS a JOIN chart_days AS c ON c.ledger_account = a.ledger_account AND c.on_date = a.to_date
    GROUP BY ALL
)
SELECT variant, from_date, to_date, chapter, ledger_account, characteristic,
       COLUMNS('_(rub|val|total)$')::DECIMAL(23, 8), closed_accounts
FROM sums
