-- The good lines of the chart feed, typed.
-- uses: checked_lines
SELECT delivery, file_no, line_no,
       cells['chapter'] AS chapter,
       cells['chapter_name'] AS chapter_name,
       cells['section_number']::INTEGER AS section_number,
       cells['section_name'] AS section_name,
       cells['subsection_name'] AS subsection_name,
       cells['ledger1_account']::INTEGER AS ledger1_account,
       cells['ledger1_account_name'] AS ledger1_account_name,
       cells['ledger_account']::BIGINT AS ledger_account,
       cells['ledger_account_name'] AS ledger_account_name,
       cells['characteristic'] AS characteristic,
       cells['is_resident']::INTEGER AS is_resident,
       cells['is_reserve']::INTEGER AS is_reserve,
       cells['is_reserved']::INTEGER AS is_reserved,
       cells['is_loan']::INTEGER AS is_loan,
       cells['is_reserved_assets']::INTEGER AS is_reserved_assets,
       cells['is_overdue']::INTEGER AS is_overdue,
       cells['is_interest']::INTEGER AS is_interest,
       cells['pair_account'] AS pair_account,
       cells['start_date']::DATE AS start_date,
       cells['end_date']::DATE AS end_date,
       cells['is_rub_only']::INTEGER AS is_rub_only,
       cells['min_term'] AS min_term,
       cells['min_term_measure'] AS min_term_measure,
       cells['max_term'] AS max_term,
       cells['max_term_measure'] AS max_term_measure,
       cells['ledger_acc_full_name_translit'] AS ledger_acc_full_name_translit,
       cells['is_revaluation'] AS is_revaluation,
       cells['is_correct'] AS is_correct
FROM checked_lines WHERE feed = 'md_ledger_account_s' AND reason IS NULL
