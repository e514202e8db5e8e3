WITH pickups AS (
  SELECT pickup_location_id AS location_id, count(*) AS pickups FROM silver GROUP BY 1
), dropoffs AS (
  SELECT dropoff_location_id AS location_id, count(*) AS dropoffs FROM silver GROUP BY 1
), flags AS (
  SELECT location_id, COALESCE(max(airport_fee) > 0, false) AS is_airport FROM (
    SELECT pickup_location_id AS location_id, airport_fee FROM silver
    UNION ALL SELECT dropoff_location_id, airport_fee FROM silver) GROUP BY location_id
)
SELECT CAST(row_number() OVER (ORDER BY p.pickups DESC, p.location_id) AS INTEGER) AS zone_rank,
  p.location_id, p.pickups, COALESCE(d.dropoffs, 0) AS dropoffs, f.is_airport
FROM pickups p LEFT JOIN dropoffs d USING (location_id) LEFT JOIN flags f USING (location_id)
ORDER BY p.pickups DESC, p.location_id LIMIT 10
