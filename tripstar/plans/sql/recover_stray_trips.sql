WITH strays AS (
  SELECT s.*, b.stddev_fare, b.upper_bound, b.lowest_fare
  FROM staged s JOIN bounds b
    ON strftime(s.pickup_datetime, '%Y-%m') = b.year || '-' || b.month AND s.pickup_location_id = b.pickup_location_id
  WHERE strftime(s.pickup_datetime, '%Y-%m') <> s.year || '-' || s.month
),
valid AS (
  SELECT * REPLACE (
      CASE CAST(rate_code AS INTEGER) WHEN 1 THEN 'standard_rate' WHEN 2 THEN 'jfk' WHEN 3 THEN 'newark'
        WHEN 4 THEN 'nassau_or_westchester' WHEN 5 THEN 'negotiated_fare' WHEN 6 THEN 'group_ride' END AS rate_code,
      CASE payment_type WHEN 1 THEN 'credit_card' WHEN 2 THEN 'cash' WHEN 3 THEN 'no_charge'
        WHEN 5 THEN 'unknown' WHEN 6 THEN 'voided' END AS payment_type),
    CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, CAST(pickup_datetime AS DATE) AS pickup_date
  FROM strays
  WHERE ok_time_order AND ok_null_keys AND trip_distance BETWEEN 0 AND 100
    AND fare_amount >= 0 AND tip_amount >= 0 AND total_amount >= 0
    AND (passenger_count BETWEEN 1 AND 6 OR (passenger_count = 0 AND payment_type = 3))
    AND payment_type IN (1, 2, 3, 5, 6) AND rate_code IN (1, 2, 3, 4, 5, 6)
    AND trip_duration_minutes BETWEEN 1 AND 240 AND fare_amount <= CASE WHEN stddev_fare = 0 THEN lowest_fare ELSE upper_bound END
),
loaded AS (
  SELECT * EXCLUDE (ord, period_year, period_month), ord, 0 AS run FROM silver_ordered
  UNION ALL BY NAME
  SELECT * EXCLUDE (year, month, vendor_id, ok_time_order, ok_null_keys, ok_period, stddev_fare, upper_bound, lowest_fare, raw_row),
    row_number() OVER (ORDER BY pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code COLLATE "C",
      pickup_location_id, dropoff_location_id, payment_type COLLATE "C", fare_amount, extra, mta_tax, tip_amount, tolls_amount) AS ord,
    1 AS run
  FROM valid
),
m_date AS (SELECT pickup_date, row_number() OVER (ORDER BY min(run), pickup_date) AS date_id FROM loaded GROUP BY pickup_date),
m_time AS (SELECT pickup_hour, row_number() OVER (ORDER BY min(run), pickup_hour) AS time_id FROM loaded GROUP BY pickup_hour),
m_rate AS (SELECT rate_code, row_number() OVER (ORDER BY min(run), rate_code COLLATE "C") AS rate_code_id FROM loaded GROUP BY rate_code),
m_pay AS (SELECT payment_type, row_number() OVER (ORDER BY min(run), payment_type COLLATE "C") AS payment_type_id FROM loaded GROUP BY payment_type)
SELECT (SELECT count(*) FROM silver) + l.ord AS trip_id,
  d.date_id, t.time_id, l.pickup_location_id, l.dropoff_location_id, r.rate_code_id, p.payment_type_id,
  l.passenger_count, l.trip_distance, l.trip_duration_minutes, l.fare_amount, l.extra, l.mta_tax, l.tip_amount,
  l.tolls_amount, l.improvement_surcharge, l.total_amount, l.congestion_surcharge, l.airport_fee, l.pickup_date
FROM loaded l
JOIN m_date d USING (pickup_date) JOIN m_time t USING (pickup_hour)
JOIN m_rate r USING (rate_code) JOIN m_pay p USING (payment_type)
WHERE l.run = 1
