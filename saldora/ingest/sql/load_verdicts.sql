-- For every delivery and feed: what loading that feed on its own would come to, and the rows it would store.
-- uses: checked_lines
SELECT delivery, feed, place,
       CASE WHEN count(line_no) = 0 THEN 'EMPTY'
            WHEN count(reason) > 0 OR (feed <> 'md_exchange_rate_d' AND count(DISTINCT row_key) < count(*)) THEN 'REJECTED'
            ELSE 'LOADED' END AS verdict,
       count(DISTINCT row_key) AS row_count
FROM (SELECT * FROM (SELECT DISTINCT delivery FROM feed_lines),
                    (VALUES (1, 'md_account_d'), (2, 'md_currency_d'), (3, 'md_exchange_rate_d'),
                            (4, 'md_ledger_account_s'), (5, 'ft_posting_f'), (6, 'ft_balance_f')) AS feeds(place, feed))
LEFT JOIN checked_lines USING (delivery, feed)
GROUP BY delivery, feed, place
