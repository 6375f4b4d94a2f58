-- uses: posting_lines, last_accepted
SELECT * EXCLUDE (delivery, file_no, line_no)
FROM posting_lines
WHERE delivery = (SELECT delivery FROM last_accepted WHERE feed = 'ft_posting_f')
