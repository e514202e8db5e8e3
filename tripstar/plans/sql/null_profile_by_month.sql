WITH counts AS (
  SELECT year, month, count(*) AS rows,
    count(*) FILTER (WHERE VendorID IS NULL) AS VendorID,
    count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS tpep_pickup_datetime,
    count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS tpep_dropoff_datetime,
    count(*) FILTER (WHERE passenger_count IS NULL OR CAST(passenger_count AS VARCHAR) ILIKE '%nan%') AS passenger_count,
    count(*) FILTER (WHERE trip_distance IS NULL OR CAST(trip_distance AS VARCHAR) ILIKE '%nan%') AS trip_distance,
    count(*) FILTER (WHERE RatecodeID IS NULL OR CAST(RatecodeID AS VARCHAR) ILIKE '%nan%') AS RatecodeID,
    count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS store_and_fwd_flag,
    count(*) FILTER (WHERE PULocationID IS NULL) AS PULocationID,
    count(*) FILTER (WHERE DOLocationID IS NULL) AS DOLocationID,
    count(*) FILTER (WHERE payment_type IS NULL) AS payment_type,
    count(*) FILTER (WHERE fare_amount IS NULL OR CAST(fare_amount AS VARCHAR) ILIKE '%nan%') AS fare_amount,
    count(*) FILTER (WHERE extra IS NULL OR CAST(extra AS VARCHAR) ILIKE '%nan%') AS extra,
    count(*) FILTER (WHERE mta_tax IS NULL OR CAST(mta_tax AS VARCHAR) ILIKE '%nan%') AS mta_tax,
    count(*) FILTER (WHERE tip_amount IS NULL OR CAST(tip_amount AS VARCHAR) ILIKE '%nan%') AS tip_amount,
    count(*) FILTER (WHERE tolls_amount IS NULL OR CAST(tolls_amount AS VARCHAR) ILIKE '%nan%') AS tolls_amount,
    count(*) FILTER (WHERE improvement_surcharge IS NULL OR CAST(improvement_surcharge AS VARCHAR) ILIKE '%nan%') AS improvement_surcharge,
    count(*) FILTER (WHERE total_amount IS NULL OR CAST(total_amount AS VARCHAR) ILIKE '%nan%') AS total_amount,
    count(*) FILTER (WHERE congestion_surcharge IS NULL OR CAST(congestion_surcharge AS VARCHAR) ILIKE '%nan%') AS congestion_surcharge,
    count(*) FILTER (WHERE Airport_fee IS NULL OR CAST(Airport_fee AS VARCHAR) ILIKE '%nan%') AS Airport_fee,
    count(*) FILTER (WHERE cbd_congestion_fee IS NULL OR CAST(cbd_congestion_fee AS VARCHAR) ILIKE '%nan%') AS cbd_congestion_fee
  FROM bronze GROUP BY year, month
)
SELECT year, month, column_name, rows, missing FROM (
  UNPIVOT counts ON VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
    tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee,
    cbd_congestion_fee
  INTO NAME column_name VALUE missing)
