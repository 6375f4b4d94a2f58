-- uses: report_variants
SELECT * EXCLUDE (variant) FROM report_variants WHERE variant = 'active' AND to_date = DATE '2018-01-31'
