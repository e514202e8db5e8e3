SELECT CAST(3 - grouping(year) - grouping(month) - grouping(payment_type) AS INTEGER) AS level,
  year, month, payment_type, count(*) AS trips, sum(total_amount) AS revenue
FROM (SELECT CAST(year(pickup_date) AS INTEGER) AS year, CAST(month(pickup_date) AS INTEGER) AS month,
        payment_type, total_amount FROM silver)
GROUP BY ROLLUP (year, month, payment_type)
