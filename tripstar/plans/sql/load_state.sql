WITH h AS (SELECT * FROM silver WHERE period_year = '2024' AND period_month >= '07')
SELECT max(pickup_date) AS high_water_mark, count(*) AS max_trip_id,
  count(DISTINCT pickup_date) AS max_date_id, count(DISTINCT pickup_hour) AS max_time_id,
  count(DISTINCT rate_code) AS max_rate_code_id, count(DISTINCT payment_type) AS max_payment_type_id
FROM h
