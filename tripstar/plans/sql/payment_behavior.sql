SELECT payment_type, count(*) AS trips, count(*) / sum(count(*)) OVER () AS trip_share,
  avg(tip_amount) AS avg_tip, sum(total_amount) AS revenue, payment_type = 'no_charge' AS is_cancellation
FROM silver GROUP BY payment_type
