WITH d_date AS (
  SELECT pickup_date, row_number() OVER (ORDER BY pickup_date) AS date_id FROM (SELECT DISTINCT pickup_date FROM silver)
),
d_time AS (
  SELECT pickup_hour, row_number() OVER (ORDER BY pickup_hour) AS time_id FROM (SELECT DISTINCT pickup_hour FROM silver)
),
d_rate AS (
  SELECT rate_code, row_number() OVER (ORDER BY rate_code COLLATE "C") AS rate_code_id
  FROM (SELECT DISTINCT rate_code FROM silver WHERE rate_code IS NOT NULL)
),
d_pay AS (
  SELECT payment_type, row_number() OVER (ORDER BY payment_type COLLATE "C") AS payment_type_id
  FROM (SELECT DISTINCT payment_type FROM silver WHERE payment_type IS NOT NULL)
),
silver_ordered AS (
  SELECT s.*, row_number() OVER (ORDER BY
      s.pickup_date ASC NULLS FIRST, s.pickup_datetime ASC NULLS FIRST, s.dropoff_datetime ASC NULLS FIRST,
      s.passenger_count ASC NULLS FIRST, s.trip_distance ASC NULLS FIRST, s.rate_code COLLATE "C" ASC NULLS FIRST,
      s.pickup_location_id ASC NULLS FIRST, s.dropoff_location_id ASC NULLS FIRST,
      s.payment_type COLLATE "C" ASC NULLS FIRST, s.fare_amount ASC NULLS FIRST, s.extra ASC NULLS FIRST,
      s.mta_tax ASC NULLS FIRST, s.tip_amount ASC NULLS FIRST, s.tolls_amount ASC NULLS FIRST,
      s.improvement_surcharge ASC NULLS FIRST, s.total_amount ASC NULLS FIRST,
      s.congestion_surcharge ASC NULLS FIRST, s.airport_fee ASC NULLS FIRST, s.cbd_congestion_fee ASC NULLS FIRST,
      s.trip_duration_minutes ASC NULLS FIRST, s.pickup_hour ASC NULLS FIRST) AS ord
  FROM silver s
),
fact AS (
  SELECT s.ord AS trip_id,
    dd.date_id, dt.time_id, s.pickup_location_id, s.dropoff_location_id, dr.rate_code_id, dp.payment_type_id,
    s.passenger_count, s.trip_distance, s.trip_duration_minutes, s.fare_amount, s.extra, s.mta_tax, s.tip_amount,
    s.tolls_amount, s.improvement_surcharge, s.total_amount, s.congestion_surcharge, s.airport_fee, s.pickup_date
  FROM silver_ordered s
  LEFT JOIN d_date dd USING (pickup_date)
  LEFT JOIN d_time dt USING (pickup_hour)
  LEFT JOIN d_rate dr USING (rate_code)
  LEFT JOIN d_pay dp USING (payment_type)
)
