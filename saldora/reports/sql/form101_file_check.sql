-- uses: returned_lines
WITH zeroed AS (
    SELECT branch_no, revision, line_no, bad_header, is_bad, NOT is_header AND NOT is_bad AS sound, characteristic,
           coalesce(COLUMNS('_(rub|val|total)$'), 0)
    FROM returned_lines
), counts AS (
    SELECT branch_no, revision, bad_header, count(*) - 1 AS data_lines,
           count(*) FILTER (is_bad) AS bad_lines, min(line_no) FILTER (is_bad) AS first_bad_line,
           count(*) FILTER (sound AND (balance_in_rub + balance_in_val <> balance_in_total
                                       OR turn_deb_rub + turn_deb_val <> turn_deb_total
                                       OR turn_cre_rub + turn_cre_val <> turn_cre_total
                                       OR balance_out_rub + balance_out_val <> balance_out_total)) AS split_breaks,
           count(*) FILTER (sound AND balance_out_total - balance_in_total <> CASE characteristic
               WHEN 'А' THEN turn_deb_total - turn_cre_total WHEN 'П' THEN turn_cre_total - turn_deb_total END)
               AS roll_breaks
    FROM zeroed GROUP BY ALL
)
SELECT branch_no, revision, data_lines,
       CASE WHEN bad_header THEN 'bad_header' WHEN bad_lines > 0 THEN 'bad_lines' ELSE 'accepted' END AS status,
       if(bad_header, NULL, COLUMNS('bad_line|_breaks'))
FROM counts
