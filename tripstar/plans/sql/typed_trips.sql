SELECT year, month, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code,
  pickup_location_id, dropoff_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
  improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee
FROM staged WHERE ok_time_order AND ok_null_keys
