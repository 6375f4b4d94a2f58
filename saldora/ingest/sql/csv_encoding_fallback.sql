WITH readings AS (
    SELECT *, try(decode(line_bytes)) AS utf8,
           [('0x' || pair)::INTEGER FOR pair IN regexp_extract_all(hex(line_bytes), '..')] AS bytes
    FROM feed_lines
), files AS (
    SELECT delivery, feed, file_no, if(count(utf8) = count(*), 'utf-8', 'latin-1') AS encoding,
           CASE WHEN count(utf8) = count(*) THEN 'utf-8' WHEN bool_or(152 IN bytes) THEN 'latin-1'
                ELSE 'windows-1251' END AS cyrillic_encoding
    FROM readings GROUP BY ALL
), windows_1251 AS (
    -- The characters of bytes 128 to 191; from 192 on come the Cyrillic letters in alphabetical order.
    SELECT 'ЂЃ‚ѓ„…†‡€‰Љ‹ЊЌЋЏђ‘’“”•–—?™љ›њќћџ' || chr(160) || 'ЎўЈ¤Ґ¦§Ё©Є«¬' || chr(173) || '®Ї°±Ііґµ¶·ё№є»јЅѕї' AS signs
)
SELECT delivery, feed, file_no, line_no, encoding,
       if(encoding = 'utf-8', utf8, coalesce(array_to_string([chr(b) FOR b IN bytes], ''), '')) AS line_text,
       cyrillic_encoding,
       if(cyrillic_encoding = 'windows-1251',
          coalesce(array_to_string(
              [CASE WHEN b < 128 THEN chr(b) WHEN b < 192 THEN signs[b - 127] ELSE chr(b + 848) END FOR b IN bytes], ''), ''),
          line_text) AS cyrillic_text
FROM readings JOIN files USING (delivery, feed, file_no), windows_1251
