-- Every line of the returned report files with its verdict and typed values. The header line has no values.
WITH split AS (
    SELECT branch_no, revision, line_no, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields,
           line_no = min(line_no) OVER (PARTITION BY branch_no, revision) AS is_header
    FROM report_lines
), cells AS (
    SELECT *, if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw) AS content
    FROM (SELECT * EXCLUDE (fields), len(fields) AS width, unnest(fields) AS raw, generate_subscripts(fields, 1) AS place
          FROM split)
), names AS (
    SELECT branch_no, revision, place, width AS header_width, lower(content) AS name,
           CASE WHEN name IN ('from_date', 'to_date') THEN 'date'
                WHEN name IN ('chapter', 'ledger_account', 'characteristic') THEN 'text'
                WHEN regexp_full_match(name, '(balance_in|turn_deb|turn_cre|balance_out)_(rub|val|total)') THEN 'amount'
           END AS kind
    FROM cells WHERE is_header
), headers AS (
    SELECT branch_no, revision, count(DISTINCT name) FILTER (kind IS NOT NULL) < count(*) AS bad_header
    FROM names GROUP BY ALL
), typed AS (
    SELECT *, if(raw = '' OR (content = '' AND kind <> 'text'), NULL, content) AS given,
           if(regexp_full_match(given, '\d{4}-\d\d-\d\d') AND given >= '0001', try_cast(given AS DATE), NULL) AS as_date,
           if(regexp_full_match(given, '-?\d+(\.\d+)?([eE][-+]?\d+)?'), try_cast(given AS DECIMAL(23, 8)), NULL) AS amount
    FROM cells JOIN names USING (branch_no, revision, place)
)
SELECT branch_no, revision, line_no, is_header, bad_header,
       NOT is_header AND bool_or(width <> header_width OR (given IS NOT NULL AND CASE kind
           WHEN 'date' THEN as_date IS NULL
           WHEN 'amount' THEN amount IS NULL
           ELSE length(given) > if(name = 'ledger_account', 5, 1) END)) AS is_bad,
       max(as_date) FILTER (name = 'from_date') AS from_date,
       max(as_date) FILTER (name = 'to_date') AS to_date,
       max(given) FILTER (name = 'chapter') AS chapter,
       max(given) FILTER (name = 'ledger_account') AS ledger_account,
       max(given) FILTER (name = 'characteristic') AS characteristic,
       max(amount) FILTER (name = 'balance_in_rub') AS balance_in_rub,
       max(amount) FILTER (name = 'balance_in_val') AS balance_in_val,
       max(amount) FILTER (name = 'balance_in_total') AS balance_in_total,
       max(amount) FILTER (name = 'turn_deb_rub') AS turn_deb_rub,
       max(amount) FILTER (name = 'turn_deb_val') AS turn_deb_val,
       max(amount) FILTER (name = 'turn_deb_total') AS turn_deb_total,
       max(amount) FILTER (name = 'turn_cre_rub') AS turn_cre_rub,
       max(amount) FILTER (name = 'turn_cre_val') AS turn_cre_val,
       max(amount) FILTER (name = 'turn_cre_total') AS turn_cre_total,
       max(amount) FILTER (name = 'balance_out_rub') AS balance_out_rub,
       max(amount) FILTER (name = 'balance_out_val') AS balance_out_val,
       max(amount) FILTER (name = 'balance_out_total') AS balance_out_total
FROM typed JOIN headers USING (branch_no, revision)
GROUP BY branch_no, revision, line_no, is_header, bad_header
