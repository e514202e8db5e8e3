-- feed: text
SELECT * EXCLUDE (period_year, period_month) FROM silver
