SELECT rate_code, count(*) AS trips, sum(fare_amount) AS fare_total, sum(tip_amount) AS tip_total,
  sum(tolls_amount) AS tolls_total, sum(total_amount) AS revenue, sum(trip_distance) AS distance_total,
  CASE WHEN sum(trip_distance) <> 0 THEN sum(fare_amount) / sum(trip_distance) END AS fare_per_mile
FROM silver GROUP BY rate_code
