-- uses: account_days, chart_days, currency_days
SELECT account_rk, account_number, char_type, currency_code, ledger_account,
       if(is_rouble, 'rouble', 'foreign') AS currency_class, start_date IS NOT NULL AS in_chart,
       chapter, ledger_account_name, char_type = characteristic AS type_matches, code_iso_char
FROM account_days
LEFT JOIN chart_days USING (on_date, ledger_account)
LEFT JOIN currency_days USING (on_date, currency_rk)
WHERE on_date = DATE '2018-01-31'
