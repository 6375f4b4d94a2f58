-- uses: checked_lines
SELECT delivery, feed, file_no, line_no, reason FROM checked_lines WHERE reason IS NOT NULL
