SELECT time_bucket(INTERVAL 1 HOUR, tpep_pickup_datetime) AS window_start,
  time_bucket(INTERVAL 1 HOUR, tpep_pickup_datetime) + INTERVAL 1 HOUR AS window_end,
  count(*) AS trips, sum(total_amount) AS revenue
FROM trip_records
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-06-01' AND tpep_pickup_datetime < TIMESTAMP '2025-08-01'
GROUP BY 1, 2
