WITH counts(table_name, row_count) AS (
    SELECT 'ft_posting_f', count(*) FROM ft_posting_f
    UNION ALL SELECT 'ft_balance_f', count(*) FROM ft_balance_f
    UNION ALL SELECT 'md_account_d', count(*) FROM md_account_d
    UNION ALL SELECT 'md_currency_d', count(*) FROM md_currency_d
    UNION ALL SELECT 'md_exchange_rate_d', count(*) FROM md_exchange_rate_d
    UNION ALL SELECT 'md_ledger_account_s', count(*) FROM md_ledger_account_s
)
SELECT * FROM counts UNION ALL SELECT 'total', sum(row_count)::BIGINT FROM counts
