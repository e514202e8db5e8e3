SELECT pickup_date, CAST(year(pickup_date) AS INTEGER) AS year, CAST(month(pickup_date) AS INTEGER) AS month,
  CAST(day(pickup_date) AS INTEGER) AS day, CAST(dayofweek(pickup_date) + 1 AS INTEGER) AS day_of_week,
  CAST(quarter(pickup_date) AS INTEGER) AS quarter, row_number() OVER (ORDER BY pickup_date) AS date_id
FROM (SELECT DISTINCT pickup_date FROM silver)
