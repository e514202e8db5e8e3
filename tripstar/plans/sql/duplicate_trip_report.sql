WITH g AS (
  SELECT source_file, count(*) AS copies FROM trip_records
  GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
    store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee,
    source_file
)
SELECT regexp_extract(source_file, '_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$', 1) AS year,
  regexp_extract(source_file, '_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$', 2) AS month,
  CAST(sum(copies) AS BIGINT) AS rows, count(*) FILTER (WHERE copies > 1) AS duplicate_groups,
  CAST(sum(copies - 1) AS BIGINT) AS extra_rows
FROM g GROUP BY 1, 2
