WITH hours AS (
  SELECT pickup_hour, count(*) AS trips, sum(total_amount) AS revenue FROM silver GROUP BY pickup_hour
)
SELECT pickup_hour, trips, revenue, CAST(rank() OVER (ORDER BY trips DESC) AS INTEGER) AS demand_rank FROM hours
