SELECT year, month, pickup_location_id, pickup_datetime, dropoff_location_id, fare_amount, upper_bound,
  fare_amount - upper_bound AS excess
FROM verdict WHERE ok_base AND fare_amount IS NOT NULL AND fare_amount > upper_bound
