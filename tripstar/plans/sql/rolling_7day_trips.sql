WITH d AS (SELECT pickup_date, count(*) AS trips FROM silver GROUP BY pickup_date)
SELECT a.pickup_date, a.trips, CAST(sum(b.trips) AS BIGINT) AS trips_7d, sum(b.trips) / 7 AS avg_7d
FROM d a JOIN d b ON b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date
GROUP BY a.pickup_date, a.trips
