SELECT 'dim_date' AS table_name, count(*) AS rows FROM (SELECT DISTINCT pickup_date FROM silver)
UNION ALL SELECT 'dim_time', count(*) FROM (SELECT DISTINCT pickup_hour FROM silver)
UNION ALL SELECT 'dim_location', count(*) FROM (
  SELECT pickup_location_id FROM silver UNION SELECT dropoff_location_id FROM silver)
UNION ALL SELECT 'dim_rate_code', count(*) FROM (SELECT DISTINCT rate_code FROM silver WHERE rate_code IS NOT NULL)
UNION ALL SELECT 'dim_payment_type', count(*) FROM (SELECT DISTINCT payment_type FROM silver WHERE payment_type IS NOT NULL)
UNION ALL SELECT 'fact_trips', count(*) FROM silver
