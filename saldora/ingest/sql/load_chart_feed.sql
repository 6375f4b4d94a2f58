-- uses: chart_lines, last_accepted
SELECT * EXCLUDE (delivery, file_no, line_no)
FROM chart_lines
WHERE delivery = (SELECT delivery FROM last_accepted WHERE feed = 'md_ledger_account_s')
