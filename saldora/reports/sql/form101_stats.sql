-- uses: form101
SELECT DATE '2018-01-01' AS from_date, DATE '2018-01-31' AS to_date, count(*) AS total_records,
       count(*) FILTER (balance_in_total <> 0) AS with_balance_in,
       count(*) FILTER (turn_deb_total <> 0 OR turn_cre_total <> 0) AS with_turnover,
       count(*) FILTER (balance_out_total <> 0) AS with_balance_out
FROM form101
