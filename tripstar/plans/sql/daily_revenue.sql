SELECT pickup_date, count(*) AS trips, sum(fare_amount) AS fare_total, sum(tip_amount) AS tip_total,
  sum(total_amount) AS revenue
FROM silver GROUP BY pickup_date
