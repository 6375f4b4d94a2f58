-- uses: currency_lines, last_accepted
SELECT * EXCLUDE (delivery, file_no, line_no)
FROM currency_lines
WHERE delivery = (SELECT delivery FROM last_accepted WHERE feed = 'md_currency_d')
