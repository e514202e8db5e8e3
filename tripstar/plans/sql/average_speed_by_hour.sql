SELECT pickup_hour, count(*) AS trips, sum(trip_distance) AS total_miles,
  sum(trip_duration_minutes / 60) AS total_hours,
  sum(trip_distance) / sum(trip_duration_minutes / 60) AS avg_speed_mph
FROM silver GROUP BY pickup_hour
