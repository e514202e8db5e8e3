SELECT CAST(year(pickup_date) AS INTEGER) AS year, CAST(quarter(pickup_date) AS INTEGER) AS quarter,
  CAST(month(pickup_date) AS INTEGER) AS month, CAST(dayofweek(pickup_date) + 1 AS INTEGER) AS day_of_week,
  count(*) AS trips, sum(total_amount) AS revenue, count(DISTINCT pickup_date) AS days,
  count(*) / count(DISTINCT pickup_date) AS trips_per_day
FROM silver GROUP BY 1, 2, 3, 4
