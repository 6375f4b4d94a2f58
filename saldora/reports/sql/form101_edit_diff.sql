-- uses: returned_lines, accepted_revisions
WITH compared AS (
    SELECT branch_no, revision = last_revision AS is_new, from_date, to_date, ledger_account, characteristic,
           coalesce(COLUMNS('_(rub|val|total)$'), 0)
    FROM returned_lines JOIN accepted_revisions USING (branch_no)
    WHERE NOT is_header AND first_revision < last_revision AND revision IN (first_revision, last_revision)
)
SELECT branch_no, from_date, to_date, ledger_account, characteristic, measure,
       (sum(amount) FILTER (NOT is_new))::DECIMAL(23, 8) AS old_value,
       (sum(amount) FILTER (is_new))::DECIMAL(23, 8) AS new_value
FROM (UNPIVOT compared ON COLUMNS('_(rub|val|total)$') INTO NAME measure VALUE amount)
GROUP BY ALL
HAVING old_value IS DISTINCT FROM new_value
