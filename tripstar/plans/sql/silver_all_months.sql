SELECT * EXCLUDE (period_year, period_month, ehail_fee) FROM silver
