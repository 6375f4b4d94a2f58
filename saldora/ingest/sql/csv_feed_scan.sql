-- uses: feed_records
SELECT delivery, feed, file_no, line_no, place::INTEGER AS position, header[place] AS column_name,
       if(fields[place] IN ('', 'NaN', 'nan', 'NULL', 'null', 'N/A', 'n/a', 'NA', 'None'), NULL, fields[place]) AS value
FROM (SELECT *, generate_subscripts(header, 1) AS place FROM feed_records WHERE NOT is_header)
