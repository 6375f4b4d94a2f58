-- uses: checked_lines, feed_columns
WITH conflicts AS (
    SELECT delivery, feed, row_key, true AS conflicting FROM checked_lines WHERE reason IS NULL
    GROUP BY delivery, feed, row_key HAVING count(DISTINCT map_values(cells)) > 1
)
SELECT delivery, feed, count(line_no) AS data_lines, count(line_no) FILTER (reason IS NULL) AS good_lines,
       count(*) FILTER (reason = 'bad_header') AS bad_header, count(*) FILTER (reason = 'extra_fields') AS extra_fields,
       count(*) FILTER (reason = 'bad_number') AS bad_number,
       count(*) FILTER (reason = 'missing_required') AS missing_required, count(*) FILTER (reason = 'too_long') AS too_long,
       good_lines - count(DISTINCT row_key) FILTER (reason IS NULL) AS repeated_lines,
       count(DISTINCT row_key) FILTER (conflicting) AS conflicting_keys
FROM (SELECT DISTINCT delivery, feed FROM feed_lines SEMI JOIN feed_columns USING (feed))
LEFT JOIN checked_lines USING (delivery, feed)
LEFT JOIN conflicts USING (delivery, feed, row_key)
GROUP BY delivery, feed
