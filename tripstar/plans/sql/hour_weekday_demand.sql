WITH days AS (
  SELECT CAST(dayofweek(pickup_date) + 1 AS INTEGER) AS day_of_week, count(DISTINCT pickup_date) AS days
  FROM silver GROUP BY 1
)
SELECT CAST(dayofweek(s.pickup_date) + 1 AS INTEGER) AS day_of_week, s.pickup_hour, count(*) AS trips,
  count(*) / any_value(d.days) AS trips_per_day
FROM silver s JOIN days d ON d.day_of_week = dayofweek(s.pickup_date) + 1
GROUP BY 1, 2
