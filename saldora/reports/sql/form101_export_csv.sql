-- uses: form101_periods
WITH cells AS (
    SELECT COLUMNS(*)::VARCHAR FROM form101_periods
), quoted AS (
    SELECT CASE WHEN COLUMNS(*) IS NULL THEN ''
                WHEN regexp_matches(COLUMNS(*), '^$|[,"\r\n]') THEN '"' || replace(COLUMNS(*), '"', '""') || '"'
                ELSE COLUMNS(*) END
    FROM cells
)
SELECT concat_ws(',', *COLUMNS(*)) AS line, false AS is_header FROM quoted
UNION ALL
SELECT 'from_date,to_date,chapter,ledger_account,characteristic,'
       || 'balance_in_rub,balance_in_val,balance_in_total,turn_deb_rub,turn_deb_val,turn_deb_total,'
       || 'turn_cre_rub,turn_cre_val,turn_cre_total,balance_out_rub,balance_out_val,balance_out_total', true
