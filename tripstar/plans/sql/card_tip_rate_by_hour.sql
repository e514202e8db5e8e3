SELECT pickup_hour, count(*) AS trips, avg(CASE WHEN tip_amount > 0 THEN 1.0 ELSE 0.0 END) AS tipped_share,
  avg(CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount END) AS avg_tip_fraction
FROM silver WHERE payment_type = 'credit_card' GROUP BY pickup_hour
