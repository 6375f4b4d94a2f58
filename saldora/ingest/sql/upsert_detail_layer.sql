-- Rows of the starting tables have no delivery and come first in each key's history.
-- uses: keyed_rows, load_verdicts
WITH history AS (
    SELECT *, lag(content) OVER (PARTITION BY feed, row_key ORDER BY delivery NULLS FIRST) AS previous FROM keyed_rows
), lines AS (
    SELECT delivery, feed, count(reason) AS bad_lines, count(line_no) - count(reason) AS good_lines
    FROM load_verdicts LEFT JOIN checked_lines USING (delivery, feed) WHERE feed <> 'ft_posting_f' GROUP BY ALL
)
SELECT l.delivery, l.feed, bad_lines, good_lines - count(*) FILTER (h.delivery = l.delivery) AS repeats,
       count(*) FILTER (h.delivery = l.delivery AND previous IS NULL) AS inserted,
       count(*) FILTER (h.delivery = l.delivery AND previous <> content) AS updated,
       count(*) FILTER (h.delivery = l.delivery AND previous = content) AS unchanged,
       count(DISTINCT row_key) AS table_rows
FROM lines AS l LEFT JOIN history AS h ON h.feed = l.feed AND coalesce(h.delivery <= l.delivery, true)
GROUP BY l.delivery, l.feed, bad_lines, good_lines
