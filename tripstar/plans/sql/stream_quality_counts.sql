WITH t AS (
  SELECT source_file,
    (tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL OR PULocationID IS NULL OR DOLocationID IS NULL
      OR trip_distance IS NULL OR CAST(trip_distance AS VARCHAR) ILIKE '%nan%'
      OR NOT COALESCE(tpep_pickup_datetime < tpep_dropoff_datetime, false)) AS bad,
    strftime(tpep_pickup_datetime, '%Y-%m') = regexp_extract(source_file, '_([0-9]{4}-[0-9]{2})\.parquet$', 1) AS in_month
  FROM trip_records
)
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE bad) AS bad_basic,
  count(*) FILTER (WHERE NOT bad AND NOT COALESCE(in_month, false)) AS out_of_period
FROM t GROUP BY source_file
