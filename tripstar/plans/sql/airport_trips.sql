WITH flags AS (
  SELECT location_id, COALESCE(max(airport_fee) > 0, false) AS is_airport FROM (
    SELECT pickup_location_id AS location_id, airport_fee FROM silver
    UNION ALL SELECT dropoff_location_id, airport_fee FROM silver) GROUP BY location_id
)
SELECT pf.is_airport AS pickup_airport, df.is_airport AS dropoff_airport, count(*) AS trips,
  sum(s.total_amount) AS revenue, avg(s.trip_distance) AS avg_distance
FROM silver s
LEFT JOIN flags pf ON pf.location_id = s.pickup_location_id
LEFT JOIN flags df ON df.location_id = s.dropoff_location_id
GROUP BY 1, 2
