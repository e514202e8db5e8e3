WITH ends AS (
  SELECT pickup_location_id AS location_id, pickup_date FROM silver
  UNION ALL SELECT dropoff_location_id, pickup_date FROM silver
)
SELECT location_id, min(pickup_date) AS first_date, max(pickup_date) AS last_date,
  count(DISTINCT pickup_date) AS active_days
FROM ends GROUP BY location_id
