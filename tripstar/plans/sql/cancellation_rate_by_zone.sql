SELECT pickup_location_id, count(*) AS trips,
  CAST(count(*) FILTER (WHERE payment_type = 'no_charge') AS BIGINT) AS cancellations,
  CAST(count(*) FILTER (WHERE payment_type = 'voided') AS BIGINT) AS voided,
  count(*) FILTER (WHERE payment_type = 'no_charge') / count(*) AS cancellation_rate
FROM silver GROUP BY pickup_location_id
