-- uses: form101_import_csv
SELECT from_date, to_date, ledger_account, characteristic,
       coalesce(sum(COLUMNS('_(rub|val|total)$')), 0)::DECIMAL(23, 8), count(DISTINCT branch_no) AS branches
FROM form101_import_csv
WHERE from_date IS NOT NULL AND to_date IS NOT NULL AND ledger_account IS NOT NULL AND characteristic IS NOT NULL
GROUP BY ALL
