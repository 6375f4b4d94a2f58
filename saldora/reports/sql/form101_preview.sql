-- uses: form101
SELECT (row_number() OVER (ORDER BY ledger_account, characteristic))::INTEGER AS position,
       chapter, ledger_account, characteristic, COLUMNS('_total$')
FROM form101
QUALIFY position <= 10
