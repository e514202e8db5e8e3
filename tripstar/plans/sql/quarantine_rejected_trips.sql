SELECT raw_row.VendorID, raw_row.tpep_pickup_datetime, raw_row.tpep_dropoff_datetime, raw_row.passenger_count,
  raw_row.trip_distance, raw_row.RatecodeID, raw_row.store_and_fwd_flag, raw_row.PULocationID, raw_row.DOLocationID,
  raw_row.payment_type, raw_row.fare_amount, raw_row.extra, raw_row.mta_tax, raw_row.tip_amount, raw_row.tolls_amount,
  raw_row.improvement_surcharge, raw_row.total_amount, raw_row.congestion_surcharge, raw_row.Airport_fee,
  raw_row.cbd_congestion_fee, raw_row.source_file, year, month,
  CASE WHEN NOT ok_time_order THEN 'time_order' WHEN NOT ok_null_keys THEN 'null_keys' WHEN NOT ok_period THEN 'period'
    ELSE concat_ws(',',
      CASE WHEN NOT ok_distance THEN 'distance' END, CASE WHEN NOT ok_negative_fare THEN 'negative_fare' END,
      CASE WHEN NOT ok_negative_tip THEN 'negative_tip' END, CASE WHEN NOT ok_negative_total THEN 'negative_total' END,
      CASE WHEN NOT ok_passengers THEN 'passengers' END, CASE WHEN NOT ok_payment_code THEN 'payment_code' END,
      CASE WHEN NOT ok_dispute THEN 'dispute' END, CASE WHEN NOT ok_fare_bound THEN 'fare_bound' END,
      CASE WHEN NOT ok_rate_code THEN 'rate_code' END, CASE WHEN NOT ok_duration THEN 'duration' END)
  END AS reasons
FROM judged WHERE NOT kept
