SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, pickup_location_id, dropoff_location_id) AS INTEGER) AS pair_rank,
  pickup_location_id, dropoff_location_id, count(*) AS trips, avg(fare_amount) AS avg_fare,
  avg(trip_duration_minutes) AS avg_duration_minutes
FROM silver GROUP BY pickup_location_id, dropoff_location_id
ORDER BY trips DESC, pickup_location_id, dropoff_location_id LIMIT 20
