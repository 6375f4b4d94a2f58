-- uses: account_days
WITH debits AS (
    SELECT coalesce(ledger_account, 'unknown') AS ledger_account,
           regexp_extract(debet_amount::VARCHAR, '[1-9]') AS first_digit
    FROM ft_posting_f LEFT JOIN account_days ON account_rk = debet_account_rk AND on_date = oper_date
    WHERE debet_amount <> 0
), shares AS (
    SELECT ledger_account, digit, count(*) FILTER (first_digit = digit::VARCHAR) AS postings,
           postings / count(*) AS share, log10(1 + 1 / digit) AS expected_share
    FROM (SELECT *, unnest(range(1, 10))::INTEGER AS digit FROM debits)
    GROUP BY ledger_account, digit
)
SELECT *, avg(abs(share - expected_share)) OVER (PARTITION BY ledger_account) AS mean_deviation FROM shares
