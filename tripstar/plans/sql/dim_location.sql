SELECT location_id, COALESCE(max(airport_fee) > 0, false) AS is_airport FROM (
  SELECT pickup_location_id AS location_id, airport_fee FROM silver
  UNION ALL SELECT dropoff_location_id, airport_fee FROM silver) GROUP BY location_id
