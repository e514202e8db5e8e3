WITH bronze AS (
  SELECT *,
    regexp_extract(source_file, '_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$', 1) AS year,
    regexp_extract(source_file, '_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$', 2) AS month
  FROM raw_feed
),
typed AS (
  SELECT year, month, VendorID AS vendor_id,
    tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime,
    CAST(trunc(CASE WHEN CAST(passenger_count AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE passenger_count END) AS INTEGER) AS passenger_count,
    CASE WHEN CAST(trip_distance AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE trip_distance END AS trip_distance,
    CASE WHEN CAST(RatecodeID AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE RatecodeID END AS rate_code,
    CAST(PULocationID AS INTEGER) AS pickup_location_id,
    CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
    CAST(payment_type AS INTEGER) AS payment_type,
    CASE WHEN CAST(fare_amount AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE fare_amount END AS fare_amount,
    CASE WHEN CAST(extra AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE extra END AS extra,
    CASE WHEN CAST(mta_tax AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE mta_tax END AS mta_tax,
    CASE WHEN payment_type = 2 THEN 0.0
         WHEN CAST(tip_amount AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE tip_amount END AS tip_amount,
    CASE WHEN CAST(tolls_amount AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE tolls_amount END AS tolls_amount,
    CASE WHEN CAST(improvement_surcharge AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE improvement_surcharge END AS improvement_surcharge,
    CASE WHEN CAST(total_amount AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE total_amount END AS total_amount,
    CASE WHEN CAST(congestion_surcharge AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
    CASE WHEN CAST(Airport_fee AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE Airport_fee END AS airport_fee,
    CASE WHEN CAST(cbd_congestion_fee AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE cbd_congestion_fee END AS cbd_congestion_fee,
    ehailFee AS ehail_fee, bronze AS raw_row
  FROM bronze
),
staged AS (
  SELECT *,
    COALESCE(pickup_datetime < dropoff_datetime, false) AS ok_time_order,
    (pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL AND trip_distance IS NOT NULL
      AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL) AS ok_null_keys,
    COALESCE(year(pickup_datetime) = CAST(year AS INTEGER)
      AND month(pickup_datetime) = CAST(month AS INTEGER), false) AS ok_period,
    CASE WHEN date_diff('second', pickup_datetime, dropoff_datetime) >= 0
         THEN CAST(date_diff('second', pickup_datetime, dropoff_datetime) AS DOUBLE) / 60 END AS trip_duration_minutes
  FROM typed
),
bounds AS (
  SELECT year, month, pickup_location_id,
    count(fare_amount) AS fares,
    avg(fare_amount) AS mean_fare,
    stddev_samp(fare_amount) AS stddev_fare,
    avg(fare_amount) + 3 * stddev_samp(fare_amount) AS upper_bound,
    min(fare_amount) AS lowest_fare
  FROM staged
  WHERE ok_time_order AND ok_null_keys AND ok_period
  GROUP BY year, month, pickup_location_id
),
verdict AS (
  SELECT s.*, b.upper_bound, b.stddev_fare,
    (s.ok_time_order AND s.ok_null_keys AND s.ok_period) AS ok_base,
    COALESCE(s.trip_distance BETWEEN 0 AND 100, false) AS ok_distance,
    COALESCE(s.fare_amount >= 0, false) AS ok_negative_fare,
    COALESCE(s.tip_amount >= 0, false) AS ok_negative_tip,
    COALESCE(s.total_amount >= 0, false) AS ok_negative_total,
    COALESCE(s.passenger_count BETWEEN 1 AND 6 OR (s.passenger_count = 0 AND s.payment_type = 3), false) AS ok_passengers,
    COALESCE(s.payment_type BETWEEN 1 AND 6, false) AS ok_payment_code,
    COALESCE(s.payment_type <> 4, false) AS ok_dispute,
    COALESCE(s.fare_amount IS NOT NULL AND (b.stddev_fare = 0 OR s.fare_amount <= b.upper_bound), false) AS ok_fare_bound,
    COALESCE(s.rate_code IN (1, 2, 3, 4, 5, 6), false) AS ok_rate_code,
    COALESCE(s.trip_duration_minutes BETWEEN 1 AND 240, false) AS ok_duration
  FROM staged s
  LEFT JOIN bounds b
    ON s.year = b.year AND s.month = b.month AND s.pickup_location_id = b.pickup_location_id
),
judged AS (
  SELECT *,
    ok_base AND ok_distance AND ok_negative_fare AND ok_negative_tip AND ok_negative_total AND ok_passengers
      AND ok_payment_code AND ok_dispute AND ok_fare_bound AND ok_rate_code AND ok_duration AS kept
  FROM verdict
),
silver AS (
  SELECT
    pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
    CASE CAST(rate_code AS INTEGER) WHEN 1 THEN 'standard_rate' WHEN 2 THEN 'jfk' WHEN 3 THEN 'newark'
      WHEN 4 THEN 'nassau_or_westchester' WHEN 5 THEN 'negotiated_fare' WHEN 6 THEN 'group_ride' END AS rate_code,
    pickup_location_id, dropoff_location_id,
    CASE payment_type WHEN 1 THEN 'credit_card' WHEN 2 THEN 'cash' WHEN 3 THEN 'no_charge'
      WHEN 5 THEN 'unknown' WHEN 6 THEN 'voided' END AS payment_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
    congestion_surcharge, airport_fee, cbd_congestion_fee, ehail_fee, trip_duration_minutes,
    CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
    CAST(pickup_datetime AS DATE) AS pickup_date,
    year AS period_year, month AS period_month
  FROM judged
  WHERE kept
)
