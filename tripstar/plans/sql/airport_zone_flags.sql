WITH ends AS (
  SELECT pickup_location_id AS location_id, true AS is_pickup, airport_fee FROM silver
  UNION ALL SELECT dropoff_location_id, false, airport_fee FROM silver
), f AS (
  SELECT location_id,
    max(airport_fee) FILTER (WHERE is_pickup) > 0 AS pickup_flag,
    max(airport_fee) FILTER (WHERE NOT is_pickup) > 0 AS dropoff_flag
  FROM ends GROUP BY location_id
)
SELECT location_id, pickup_flag, dropoff_flag,
  COALESCE(pickup_flag, false) OR COALESCE(dropoff_flag, false) AS is_airport,
  COALESCE(pickup_flag, false) AS pickup_only
FROM f
