-- uses: form101_periods
WITH months AS (
    SELECT * FROM form101_periods WHERE to_date = last_day(from_date)
)
SELECT from_date, ledger_account, characteristic,
       CASE WHEN prev.to_date IS NULL THEN 'new' WHEN this.to_date IS NULL THEN 'gone' ELSE 'both' END AS presence,
       coalesce(prev.balance_out_total, 0)::DECIMAL(23, 8) AS prev_balance_out,
       coalesce(this.balance_in_total, 0)::DECIMAL(23, 8) AS balance_in,
       (balance_in - prev_balance_out)::DECIMAL(23, 8) AS difference,
       (coalesce(this.turn_deb_total, 0) - coalesce(prev.turn_deb_total, 0))::DECIMAL(23, 8) AS turn_deb_change,
       (coalesce(this.turn_cre_total, 0) - coalesce(prev.turn_cre_total, 0))::DECIMAL(23, 8) AS turn_cre_change
FROM months AS this
FULL JOIN (SELECT * REPLACE (to_date + 1 AS from_date) FROM months) AS prev
    USING (from_date, ledger_account, characteristic)
WHERE from_date IN (DATE '2018-02-01', DATE '2018-03-01')
