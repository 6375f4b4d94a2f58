-- The copies of a posting are numbered, which gives each of them a key.
-- uses: keyed_rows, posting_lines, load_detail_layer
WITH postings AS (
    SELECT delivery, (oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount)::VARCHAR AS content
    FROM (FROM ft_posting_f UNION ALL BY NAME FROM posting_lines)
), all_rows AS (
    SELECT feed, delivery, row_key, content FROM keyed_rows
    UNION ALL
    SELECT 'ft_posting_f', delivery, content || row_number() OVER (PARTITION BY delivery, content), content
    FROM postings
), old AS (
    SELECT feed, loads.delivery, outcome, row_key, content
    FROM all_rows JOIN load_detail_layer AS loads USING (feed)
    WHERE all_rows.delivery IS NULL
), new AS (
    SELECT feed, delivery, row_key, content FROM all_rows JOIN load_detail_layer USING (feed, delivery)
    WHERE outcome = 'LOADED'
    UNION ALL
    SELECT feed, delivery, row_key, content FROM old WHERE outcome <> 'LOADED'
), compared AS (
    SELECT delivery, feed, old.content AS before, new.content AS after FROM old FULL JOIN new USING (feed, delivery, row_key)
)
SELECT delivery, feed, outcome,
       count(after) FILTER (before IS NULL) AS added, count(*) FILTER (before <> after) AS changed,
       count(*) FILTER (before = after) AS unchanged, count(before) FILTER (after IS NULL) AS removed
FROM load_detail_layer LEFT JOIN compared USING (delivery, feed)
GROUP BY delivery, feed, outcome
