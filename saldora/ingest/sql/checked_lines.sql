-- Every data line of the known feeds: why it is bad, if it is, and its typed values as a map of normalised text.
-- uses: feed_records, csv_feed_scan, feed_columns
WITH texts AS (
    SELECT r.*, c.column_name, kind, required,
           CASE WHEN feed <> 'md_currency_d' OR kind <> '3' THEN value
                ELSE nullif(left(replace(value, if(c.column_name = 'currency_code', '.0', chr(152)), ''), 3), 'nan')
           END AS given,
           CASE feed WHEN 'ft_posting_f' THEN regexp_extract(given, '^(\d\d?)-(\d\d?)-(\d{4})$', ['d', 'm', 'y'])
                     WHEN 'ft_balance_f' THEN regexp_extract(given, '^(\d\d?)\.(\d\d?)\.(\d{4})$', ['d', 'm', 'y'])
                     ELSE regexp_extract(given, '^(\d{4})-(\d\d?)-(\d\d?)$', ['y', 'm', 'd']) END AS parts
    FROM feed_records AS r
    JOIN feed_columns AS c USING (feed)
    LEFT JOIN csv_feed_scan USING (delivery, feed, file_no, line_no, column_name)
    WHERE NOT is_header AND position IS NOT DISTINCT FROM list_position(header, c.column_name)
), typed AS (
    SELECT *, if(regexp_full_match(given, '-?\d+'), given, NULL) AS whole,
           if(regexp_full_match(given, '-?\d+(\.\d+)?([eE][-+]?\d+)?'), given, NULL) AS fractional,
           CASE kind WHEN 'int' THEN try_cast(whole AS INTEGER)::VARCHAR
                     WHEN 'bigint' THEN try_cast(whole AS BIGINT)::VARCHAR
                     WHEN 'money' THEN try_cast(fractional AS DECIMAL(23, 8))::VARCHAR
                     WHEN 'rate' THEN try_cast(fractional AS DECIMAL(14, 8))::VARCHAR
                     WHEN 'date' THEN try_cast(nullif(parts.y, '0000') || '-' || parts.m || '-' || parts.d AS DATE)::VARCHAR
                     ELSE given END AS parsed
    FROM texts
)
SELECT delivery, feed, file_no, line_no,
       CASE WHEN count(*) FILTER (column_name IN header) < max(len(header)) THEN 'bad_header'
            WHEN bool_or(len(fields) > len(header)) THEN 'extra_fields'
            WHEN bool_or(kind IN ('int', 'bigint', 'money', 'rate') AND given IS NOT NULL AND parsed IS NULL)
                THEN 'bad_number'
            WHEN bool_or(required AND parsed IS NULL) THEN 'missing_required'
            WHEN bool_or(length(parsed) > try_cast(kind AS INTEGER)) THEN 'too_long' END AS reason,
       map(list(column_name ORDER BY column_name), list(parsed ORDER BY column_name)) AS cells,
       -- The keys of all tables are their required columns with these names; postings are told apart by line.
       if(feed = 'ft_posting_f', [file_no::VARCHAR, line_no::VARCHAR],
          list(parsed ORDER BY column_name) FILTER (
              column_name IN ('on_date', 'data_actual_date', 'start_date', 'account_rk', 'ledger_account')
              OR (column_name = 'currency_rk' AND feed IN ('md_currency_d', 'md_exchange_rate_d')))) AS row_key
FROM typed
GROUP BY delivery, feed, file_no, line_no
