SELECT CAST(year(pickup_date) AS INTEGER) AS year, CAST(month(pickup_date) AS INTEGER) AS month,
  count(*) AS trips, sum(total_amount) AS revenue, avg(fare_amount) AS avg_fare,
  avg(trip_distance) AS avg_distance, avg(trip_duration_minutes) AS avg_duration_minutes,
  avg(passenger_count) AS avg_passengers
FROM silver GROUP BY 1, 2
