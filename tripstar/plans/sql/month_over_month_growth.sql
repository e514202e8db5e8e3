WITH m AS (
  SELECT CAST(year(pickup_date) AS INTEGER) AS year, CAST(month(pickup_date) AS INTEGER) AS month,
    count(*) AS trips, sum(total_amount) AS revenue
  FROM silver GROUP BY 1, 2
)
SELECT m.year, m.month, m.trips, m.revenue, m.trips - p.trips AS trips_change,
  (m.trips - p.trips) / p.trips AS trips_growth
FROM m LEFT JOIN m p ON p.year * 12 + p.month + 1 = m.year * 12 + m.month
