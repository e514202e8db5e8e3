SELECT * EXCLUDE (period_year, period_month, ehail_fee) FROM silver WHERE period_year = '2024' AND period_month = '11'
