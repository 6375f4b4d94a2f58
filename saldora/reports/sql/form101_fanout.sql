-- uses: report_variants, form101
SELECT v.* EXCLUDE (variant, closed_accounts),
       (v.balance_in_total - f.balance_in_total)::DECIMAL(23, 8) AS excess_in,
       (v.balance_out_total - f.balance_out_total)::DECIMAL(23, 8) AS excess_out
FROM report_variants AS v JOIN form101 AS f USING (to_date, ledger_account, characteristic)
WHERE variant = 'fanout'
