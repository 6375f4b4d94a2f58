-- The chart entry that stands for each ledger account on each day: the one in force, else the latest.
-- uses: quarter_days
SELECT on_date, c.* REPLACE (c.ledger_account::VARCHAR AS ledger_account)
FROM quarter_days, md_ledger_account_s AS c
QUALIFY row_number() OVER (
    PARTITION BY on_date, c.ledger_account
    ORDER BY on_date BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31') DESC, start_date DESC
) = 1
