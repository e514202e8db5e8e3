WITH c AS (
  SELECT CAST(year(pickup_date) AS INTEGER) AS year, CAST(month(pickup_date) AS INTEGER) AS month,
    passenger_count, count(*) AS trips
  FROM silver GROUP BY 1, 2, 3
)
SELECT year, month, passenger_count, trips, trips / sum(trips) OVER (PARTITION BY year, month) AS month_share FROM c
