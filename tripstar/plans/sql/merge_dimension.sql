WITH h AS (SELECT * FROM silver WHERE period_year = '2024' AND period_month >= '07'),
keyed AS (
  SELECT 'date' AS dimension, strftime(pickup_date, '%Y-%m-%d') AS k, strftime(pickup_date, '%Y-%m-%d') AS sk,
    pickup_date IN (SELECT pickup_date FROM h) AS old
  FROM (SELECT DISTINCT pickup_date FROM silver)
  UNION ALL SELECT 'time', CAST(pickup_hour AS VARCHAR), lpad(CAST(pickup_hour AS VARCHAR), 2, '0'),
    pickup_hour IN (SELECT pickup_hour FROM h)
  FROM (SELECT DISTINCT pickup_hour FROM silver)
  UNION ALL SELECT 'rate_code', rate_code, rate_code, rate_code IN (SELECT rate_code FROM h)
  FROM (SELECT DISTINCT rate_code FROM silver WHERE rate_code IS NOT NULL)
  UNION ALL SELECT 'payment_type', payment_type, payment_type, payment_type IN (SELECT payment_type FROM h)
  FROM (SELECT DISTINCT payment_type FROM silver WHERE payment_type IS NOT NULL)
),
numbered AS (
  SELECT dimension, k, CAST(CASE WHEN old THEN row_number() OVER (PARTITION BY dimension, old ORDER BY sk COLLATE "C")
    ELSE count(*) FILTER (WHERE old) OVER (PARTITION BY dimension)
         + row_number() OVER (PARTITION BY dimension, old ORDER BY sk COLLATE "C") END AS BIGINT) AS id
  FROM keyed
),
flags AS (
  SELECT location_id, COALESCE(max(airport_fee) > 0, false) AS is_airport FROM (
    SELECT pickup_location_id AS location_id, airport_fee FROM silver
    UNION ALL SELECT dropoff_location_id, airport_fee FROM silver) GROUP BY location_id
)
SELECT dimension, k AS natural_key, id,
  CASE WHEN dimension = 'payment_type' THEN k = 'no_charge' END AS flag
FROM numbered
UNION ALL SELECT 'location', CAST(location_id AS VARCHAR), NULL, is_airport FROM flags
