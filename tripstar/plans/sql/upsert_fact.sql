WITH f AS (SELECT DISTINCT * FROM trip_fixes WHERE trip_id IS NOT NULL),
w AS (
  SELECT * FROM (SELECT f.*, row_number() OVER (PARTITION BY trip_id ORDER BY fixed_at DESC, fix_id DESC) AS rn FROM f)
  WHERE rn = 1
)
SELECT x.trip_id, x.date_id, x.time_id, x.pickup_location_id, x.dropoff_location_id, x.rate_code_id,
  x.payment_type_id, x.passenger_count, x.trip_distance, x.trip_duration_minutes,
  COALESCE(w.fare_amount, x.fare_amount) AS fare_amount, x.extra, x.mta_tax,
  COALESCE(w.tip_amount, x.tip_amount) AS tip_amount, COALESCE(w.tolls_amount, x.tolls_amount) AS tolls_amount,
  x.improvement_surcharge, COALESCE(w.total_amount, x.total_amount) AS total_amount,
  x.congestion_surcharge, x.airport_fee, x.pickup_date
FROM fact x LEFT JOIN w ON w.trip_id = x.trip_id
