-- The fields of every line that is not blank, beside the names in its file's header.
-- uses: csv_encoding_fallback
WITH split AS (
    SELECT delivery, feed, file_no, line_no,
           regexp_replace(regexp_replace(line_text, '^\x{FEFF}', ''), '\r$', '') AS content,
           [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(content || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS fields
    FROM csv_encoding_fallback WHERE content <> ''
), headers AS (
    SELECT delivery, feed, file_no, min(line_no) AS header_no, arg_min(fields, line_no) AS names FROM split GROUP BY ALL
)
SELECT delivery, feed, file_no, line_no, line_no = header_no AS is_header, fields, [lower(n) FOR n IN names] AS header
FROM split JOIN headers USING (delivery, feed, file_no)
