SELECT year, month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_period, count(*) AS rows,
  min(tpep_pickup_datetime) AS earliest_pickup, max(tpep_pickup_datetime) AS latest_pickup
FROM bronze
WHERE tpep_pickup_datetime IS NOT NULL AND strftime(tpep_pickup_datetime, '%Y-%m') <> year || '-' || month
GROUP BY 1, 2, 3
