WITH s AS (SELECT *, pickup_date >= DATE '2025-01-01' AS late FROM silver),
d AS (SELECT count(DISTINCT pickup_date) FILTER (NOT late) AS days_before, count(DISTINCT pickup_date) FILTER (late) AS days_after FROM s)
SELECT pickup_location_id,
  COALESCE(count(*) FILTER (NOT late) / any_value(days_before), 0) AS daily_trips_before,
  COALESCE(count(*) FILTER (late) / any_value(days_after), 0) AS daily_trips_after,
  avg(total_amount) FILTER (NOT late) AS avg_total_before, avg(total_amount) FILTER (late) AS avg_total_after,
  sum(trip_distance) FILTER (NOT late) / (sum(trip_duration_minutes) FILTER (NOT late) / 60) AS speed_before,
  sum(trip_distance) FILTER (late) / (sum(trip_duration_minutes) FILTER (late) / 60) AS speed_after,
  avg(CASE WHEN cbd_congestion_fee > 0 THEN 1.0 ELSE 0.0 END) FILTER (late) AS charged_share
FROM s, d GROUP BY pickup_location_id
