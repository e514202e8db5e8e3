WITH z AS (
  SELECT CAST(year(pickup_date) AS INTEGER) AS year, CAST(month(pickup_date) AS INTEGER) AS month,
    pickup_location_id, count(*) AS trips, sum(total_amount) AS revenue
  FROM silver GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM z
)
SELECT * FROM r WHERE revenue_rank <= 5
