-- uses: form101, chart_days
WITH placed AS (
    SELECT f.*, coalesce(c.chapter, '?') AS step1, coalesce(section_number::VARCHAR, '?') AS step2,
           coalesce(ledger1_account::VARCHAR, '?') AS step3, f.ledger_account AS step4
    FROM form101 AS f JOIN chart_days AS c ON c.ledger_account = f.ledger_account AND c.on_date = f.to_date
)
SELECT (4 - bit_count(grouping(step1, step2, step3, step4)))::INTEGER AS level,
       concat_ws('/', step1, step2, step3, step4) AS path, characteristic, count(*) AS report_rows,
       sum(COLUMNS('_total$'))::DECIMAL(23, 8)
FROM placed
GROUP BY characteristic, ROLLUP (step1, step2, step3, step4)
