-- The declared columns of each feed. A number stands for text of at most that length, and ! for required.
SELECT feed, split_part(entry, ':', 1) AS column_name, rtrim(split_part(entry, ':', 2), '!') AS kind,
       entry LIKE '%!' AS required
FROM (SELECT feed, unnest(regexp_split_to_array(entries, '\s+')) AS entry FROM (VALUES
    ('ft_posting_f', 'oper_date:date! credit_account_rk:bigint! debet_account_rk:bigint! credit_amount:money
                      debet_amount:money'),
    ('ft_balance_f', 'on_date:date! account_rk:bigint! currency_rk:bigint balance_out:money'),
    ('md_account_d', 'data_actual_date:date! data_actual_end_date:date! account_rk:bigint! account_number:20!
                      char_type:1! currency_rk:bigint! currency_code:3!'),
    ('md_currency_d', 'currency_rk:bigint! data_actual_date:date! data_actual_end_date:date currency_code:3
                       code_iso_char:3'),
    ('md_exchange_rate_d', 'data_actual_date:date! data_actual_end_date:date currency_rk:bigint! reduced_cource:rate
                            code_iso_num:3'),
    ('md_ledger_account_s', 'chapter:1 chapter_name:16 section_number:int section_name:22 subsection_name:21
                             ledger1_account:int ledger1_account_name:47 ledger_account:bigint! ledger_account_name:153
                             characteristic:1 is_resident:int is_reserve:int is_reserved:int is_loan:int
                             is_reserved_assets:int is_overdue:int is_interest:int pair_account:5 start_date:date!
                             end_date:date is_rub_only:int min_term:1 min_term_measure:1 max_term:1 max_term_measure:1
                             ledger_acc_full_name_translit:1 is_revaluation:1 is_correct:1')
) AS declared(feed, entries))
