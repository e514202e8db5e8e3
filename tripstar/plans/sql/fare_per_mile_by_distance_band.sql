WITH banded AS (
  SELECT *, CASE
    WHEN trip_distance >= 0 AND trip_distance < 1 THEN '0-1'
    WHEN trip_distance >= 1 AND trip_distance < 2 THEN '1-2'
    WHEN trip_distance >= 2 AND trip_distance < 5 THEN '2-5'
    WHEN trip_distance >= 5 AND trip_distance < 10 THEN '5-10'
    WHEN trip_distance >= 10 AND trip_distance < 20 THEN '10-20'
    WHEN trip_distance >= 20 AND trip_distance <= 100 THEN '20-100' END AS distance_band
  FROM silver
)
SELECT distance_band, count(*) AS trips, avg(fare_amount) AS avg_fare,
  CASE WHEN sum(trip_distance) <> 0 THEN sum(fare_amount) / sum(trip_distance) END AS fare_per_mile
FROM banded WHERE distance_band IS NOT NULL GROUP BY distance_band
