WITH text_feed AS (
  SELECT
    CAST(trunc(CASE WHEN regexp_full_match(trim(VENDORID), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(VENDORID) AS DOUBLE) END) AS BIGINT) AS VendorID,
    CASE WHEN regexp_full_match(trim(TPEP_PICKUP_DATETIME), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(trim(TPEP_PICKUP_DATETIME), 'T', ' ') AS TIMESTAMP) END AS tpep_pickup_datetime,
    CASE WHEN regexp_full_match(trim(Tpep_Dropoff_Datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(trim(Tpep_Dropoff_Datetime), 'T', ' ') AS TIMESTAMP) END AS tpep_dropoff_datetime,
    CASE WHEN regexp_full_match(trim(passenger_count), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(passenger_count) AS DOUBLE) END AS passenger_count,
    CASE WHEN regexp_full_match(trim(trip_distance), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(trip_distance) AS DOUBLE) END AS trip_distance,
    CASE WHEN regexp_full_match(trim(RATECODEID), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(RATECODEID) AS DOUBLE) END AS RatecodeID,
    store_and_fwd_flag,
    CAST(trunc(CASE WHEN regexp_full_match(trim(pulocationid), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(pulocationid) AS DOUBLE) END) AS BIGINT) AS PULocationID,
    CAST(trunc(CASE WHEN regexp_full_match(trim(DOLocationId), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(DOLocationId) AS DOUBLE) END) AS BIGINT) AS DOLocationID,
    CAST(trunc(CASE WHEN regexp_full_match(trim(payment_type), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(payment_type) AS DOUBLE) END) AS BIGINT) AS payment_type,
    CASE WHEN regexp_full_match(trim(fare_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fare_amount) AS DOUBLE) END AS fare_amount,
    CASE WHEN regexp_full_match(trim(extra), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(extra) AS DOUBLE) END AS extra,
    CASE WHEN regexp_full_match(trim(mta_tax), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(mta_tax) AS DOUBLE) END AS mta_tax,
    CASE WHEN regexp_full_match(trim(tip_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(tip_amount) AS DOUBLE) END AS tip_amount,
    CASE WHEN regexp_full_match(trim(tolls_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(tolls_amount) AS DOUBLE) END AS tolls_amount,
    CASE WHEN regexp_full_match(trim(improvement_surcharge), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(improvement_surcharge) AS DOUBLE) END AS improvement_surcharge,
    CASE WHEN regexp_full_match(trim(total_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(total_amount) AS DOUBLE) END AS total_amount,
    CASE WHEN regexp_full_match(trim(congestion_surcharge), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(congestion_surcharge) AS DOUBLE) END AS congestion_surcharge,
    CASE WHEN regexp_full_match(trim(airport_fee), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(airport_fee) AS DOUBLE) END AS Airport_fee,
    CAST(NULL AS DOUBLE) AS cbd_congestion_fee,
    source_file,
    ehailFee
  FROM legacy_trip_text
)
