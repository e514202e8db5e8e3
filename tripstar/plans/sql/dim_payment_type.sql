SELECT payment_type, payment_type = 'no_charge' AS is_cancellation,
  row_number() OVER (ORDER BY payment_type COLLATE "C") AS payment_type_id
FROM (SELECT DISTINCT payment_type FROM silver WHERE payment_type IS NOT NULL)
