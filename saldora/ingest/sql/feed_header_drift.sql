-- uses: feed_records, feed_columns
WITH files AS (
    SELECT delivery, feed, file_no, coalesce(any_value(header), []) AS names, count(*) FILTER (NOT is_header) AS data_lines
    FROM (SELECT DISTINCT delivery, feed, file_no FROM feed_lines) LEFT JOIN feed_records USING (delivery, feed, file_no)
    GROUP BY ALL
), expected AS (
    SELECT feed, list(column_name) AS declared, list(column_name) FILTER (required) AS needed FROM feed_columns GROUP BY ALL
)
SELECT delivery, feed, file_no,
       list_sort([n FOR n IN needed IF NOT list_contains(names, n)]) AS missing_required,
       list_sort([n FOR n IN declared IF NOT list_contains(names || needed, n)]) AS missing_optional,
       list_sort(list_distinct([n FOR n IN names IF NOT list_contains(declared, n)])) AS unknown_columns,
       list_sort(list_distinct([n FOR n, i IN names IF list_position(names, n) < i])) AS repeated_columns,
       data_lines
FROM files JOIN expected USING (feed)
