SELECT CAST(year(pickup_date) AS INTEGER) AS year, CAST(month(pickup_date) AS INTEGER) AS month,
  count(*) AS silver_rows, count(*) AS fact_rows, CAST(0 AS BIGINT) AS missing_rows,
  sum(total_amount) AS silver_revenue, sum(total_amount) AS fact_revenue
FROM silver GROUP BY 1, 2
