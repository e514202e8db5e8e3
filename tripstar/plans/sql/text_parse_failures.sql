SELECT 'VENDORID' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ("VENDORID" IS NULL OR trim("VENDORID") = '')) AS blank,
  count(*) FILTER (WHERE (NOT ("VENDORID" IS NULL OR trim("VENDORID") = '') AND NOT COALESCE(regexp_full_match(trim("VENDORID"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS unreadable,
  min("VENDORID") FILTER (WHERE (NOT ("VENDORID" IS NULL OR trim("VENDORID") = '') AND NOT COALESCE(regexp_full_match(trim("VENDORID"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS example
FROM legacy_trip_text
UNION ALL
SELECT 'TPEP_PICKUP_DATETIME' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ("TPEP_PICKUP_DATETIME" IS NULL OR trim("TPEP_PICKUP_DATETIME") = '')) AS blank,
  count(*) FILTER (WHERE (NOT ("TPEP_PICKUP_DATETIME" IS NULL OR trim("TPEP_PICKUP_DATETIME") = '') AND NOT COALESCE((regexp_full_match(trim("TPEP_PICKUP_DATETIME"), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') AND TRY_CAST(replace(trim("TPEP_PICKUP_DATETIME"), 'T', ' ') AS TIMESTAMP) IS NOT NULL), false))) AS unreadable,
  min("TPEP_PICKUP_DATETIME") FILTER (WHERE (NOT ("TPEP_PICKUP_DATETIME" IS NULL OR trim("TPEP_PICKUP_DATETIME") = '') AND NOT COALESCE((regexp_full_match(trim("TPEP_PICKUP_DATETIME"), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') AND TRY_CAST(replace(trim("TPEP_PICKUP_DATETIME"), 'T', ' ') AS TIMESTAMP) IS NOT NULL), false))) AS example
FROM legacy_trip_text
UNION ALL
SELECT 'Tpep_Dropoff_Datetime' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ("Tpep_Dropoff_Datetime" IS NULL OR trim("Tpep_Dropoff_Datetime") = '')) AS blank,
  count(*) FILTER (WHERE (NOT ("Tpep_Dropoff_Datetime" IS NULL OR trim("Tpep_Dropoff_Datetime") = '') AND NOT COALESCE((regexp_full_match(trim("Tpep_Dropoff_Datetime"), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') AND TRY_CAST(replace(trim("Tpep_Dropoff_Datetime"), 'T', ' ') AS TIMESTAMP) IS NOT NULL), false))) AS unreadable,
  min("Tpep_Dropoff_Datetime") FILTER (WHERE (NOT ("Tpep_Dropoff_Datetime" IS NULL OR trim("Tpep_Dropoff_Datetime") = '') AND NOT COALESCE((regexp_full_match(trim("Tpep_Dropoff_Datetime"), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') AND TRY_CAST(replace(trim("Tpep_Dropoff_Datetime"), 'T', ' ') AS TIMESTAMP) IS NOT NULL), false))) AS example
FROM legacy_trip_text
UNION ALL
SELECT 'passenger_count' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ("passenger_count" IS NULL OR trim("passenger_count") = '')) AS blank,
  count(*) FILTER (WHERE (NOT ("passenger_count" IS NULL OR trim("passenger_count") = '') AND NOT COALESCE(regexp_full_match(trim("passenger_count"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS unreadable,
  min("passenger_count") FILTER (WHERE (NOT ("passenger_count" IS NULL OR trim("passenger_count") = '') AND NOT COALESCE(regexp_full_match(trim("passenger_count"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS example
FROM legacy_trip_text
UNION ALL
SELECT 'trip_distance' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ("trip_distance" IS NULL OR trim("trip_distance") = '')) AS blank,
  count(*) FILTER (WHERE (NOT ("trip_distance" IS NULL OR trim("trip_distance") = '') AND NOT COALESCE(regexp_full_match(trim("trip_distance"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS unreadable,
  min("trip_distance") FILTER (WHERE (NOT ("trip_distance" IS NULL OR trim("trip_distance") = '') AND NOT COALESCE(regexp_full_match(trim("trip_distance"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS example
FROM legacy_trip_text
UNION ALL
SELECT 'RATECODEID' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ("RATECODEID" IS NULL OR trim("RATECODEID") = '')) AS blank,
  count(*) FILTER (WHERE (NOT ("RATECODEID" IS NULL OR trim("RATECODEID") = '') AND NOT COALESCE(regexp_full_match(trim("RATECODEID"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS unreadable,
  min("RATECODEID") FILTER (WHERE (NOT ("RATECODEID" IS NULL OR trim("RATECODEID") = '') AND NOT COALESCE(regexp_full_match(trim("RATECODEID"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS example
FROM legacy_trip_text
UNION ALL
SELECT 'pulocationid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ("pulocationid" IS NULL OR trim("pulocationid") = '')) AS blank,
  count(*) FILTER (WHERE (NOT ("pulocationid" IS NULL OR trim("pulocationid") = '') AND NOT COALESCE(regexp_full_match(trim("pulocationid"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS unreadable,
  min("pulocationid") FILTER (WHERE (NOT ("pulocationid" IS NULL OR trim("pulocationid") = '') AND NOT COALESCE(regexp_full_match(trim("pulocationid"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS example
FROM legacy_trip_text
UNION ALL
SELECT 'DOLocationId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ("DOLocationId" IS NULL OR trim("DOLocationId") = '')) AS blank,
  count(*) FILTER (WHERE (NOT ("DOLocationId" IS NULL OR trim("DOLocationId") = '') AND NOT COALESCE(regexp_full_match(trim("DOLocationId"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS unreadable,
  min("DOLocationId") FILTER (WHERE (NOT ("DOLocationId" IS NULL OR trim("DOLocationId") = '') AND NOT COALESCE(regexp_full_match(trim("DOLocationId"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS example
FROM legacy_trip_text
UNION ALL
SELECT 'payment_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ("payment_type" IS NULL OR trim("payment_type") = '')) AS blank,
  count(*) FILTER (WHERE (NOT ("payment_type" IS NULL OR trim("payment_type") = '') AND NOT COALESCE(regexp_full_match(trim("payment_type"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS unreadable,
  min("payment_type") FILTER (WHERE (NOT ("payment_type" IS NULL OR trim("payment_type") = '') AND NOT COALESCE(regexp_full_match(trim("payment_type"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS example
FROM legacy_trip_text
UNION ALL
SELECT 'fare_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ("fare_amount" IS NULL OR trim("fare_amount") = '')) AS blank,
  count(*) FILTER (WHERE (NOT ("fare_amount" IS NULL OR trim("fare_amount") = '') AND NOT COALESCE(regexp_full_match(trim("fare_amount"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS unreadable,
  min("fare_amount") FILTER (WHERE (NOT ("fare_amount" IS NULL OR trim("fare_amount") = '') AND NOT COALESCE(regexp_full_match(trim("fare_amount"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS example
FROM legacy_trip_text
UNION ALL
SELECT 'extra' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ("extra" IS NULL OR trim("extra") = '')) AS blank,
  count(*) FILTER (WHERE (NOT ("extra" IS NULL OR trim("extra") = '') AND NOT COALESCE(regexp_full_match(trim("extra"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS unreadable,
  min("extra") FILTER (WHERE (NOT ("extra" IS NULL OR trim("extra") = '') AND NOT COALESCE(regexp_full_match(trim("extra"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS example
FROM legacy_trip_text
UNION ALL
SELECT 'mta_tax' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ("mta_tax" IS NULL OR trim("mta_tax") = '')) AS blank,
  count(*) FILTER (WHERE (NOT ("mta_tax" IS NULL OR trim("mta_tax") = '') AND NOT COALESCE(regexp_full_match(trim("mta_tax"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS unreadable,
  min("mta_tax") FILTER (WHERE (NOT ("mta_tax" IS NULL OR trim("mta_tax") = '') AND NOT COALESCE(regexp_full_match(trim("mta_tax"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS example
FROM legacy_trip_text
UNION ALL
SELECT 'tip_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ("tip_amount" IS NULL OR trim("tip_amount") = '')) AS blank,
  count(*) FILTER (WHERE (NOT ("tip_amount" IS NULL OR trim("tip_amount") = '') AND NOT COALESCE(regexp_full_match(trim("tip_amount"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS unreadable,
  min("tip_amount") FILTER (WHERE (NOT ("tip_amount" IS NULL OR trim("tip_amount") = '') AND NOT COALESCE(regexp_full_match(trim("tip_amount"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS example
FROM legacy_trip_text
UNION ALL
SELECT 'tolls_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ("tolls_amount" IS NULL OR trim("tolls_amount") = '')) AS blank,
  count(*) FILTER (WHERE (NOT ("tolls_amount" IS NULL OR trim("tolls_amount") = '') AND NOT COALESCE(regexp_full_match(trim("tolls_amount"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS unreadable,
  min("tolls_amount") FILTER (WHERE (NOT ("tolls_amount" IS NULL OR trim("tolls_amount") = '') AND NOT COALESCE(regexp_full_match(trim("tolls_amount"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS example
FROM legacy_trip_text
UNION ALL
SELECT 'improvement_surcharge' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ("improvement_surcharge" IS NULL OR trim("improvement_surcharge") = '')) AS blank,
  count(*) FILTER (WHERE (NOT ("improvement_surcharge" IS NULL OR trim("improvement_surcharge") = '') AND NOT COALESCE(regexp_full_match(trim("improvement_surcharge"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS unreadable,
  min("improvement_surcharge") FILTER (WHERE (NOT ("improvement_surcharge" IS NULL OR trim("improvement_surcharge") = '') AND NOT COALESCE(regexp_full_match(trim("improvement_surcharge"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS example
FROM legacy_trip_text
UNION ALL
SELECT 'total_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ("total_amount" IS NULL OR trim("total_amount") = '')) AS blank,
  count(*) FILTER (WHERE (NOT ("total_amount" IS NULL OR trim("total_amount") = '') AND NOT COALESCE(regexp_full_match(trim("total_amount"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS unreadable,
  min("total_amount") FILTER (WHERE (NOT ("total_amount" IS NULL OR trim("total_amount") = '') AND NOT COALESCE(regexp_full_match(trim("total_amount"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS example
FROM legacy_trip_text
UNION ALL
SELECT 'congestion_surcharge' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ("congestion_surcharge" IS NULL OR trim("congestion_surcharge") = '')) AS blank,
  count(*) FILTER (WHERE (NOT ("congestion_surcharge" IS NULL OR trim("congestion_surcharge") = '') AND NOT COALESCE(regexp_full_match(trim("congestion_surcharge"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS unreadable,
  min("congestion_surcharge") FILTER (WHERE (NOT ("congestion_surcharge" IS NULL OR trim("congestion_surcharge") = '') AND NOT COALESCE(regexp_full_match(trim("congestion_surcharge"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS example
FROM legacy_trip_text
UNION ALL
SELECT 'airport_fee' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ("airport_fee" IS NULL OR trim("airport_fee") = '')) AS blank,
  count(*) FILTER (WHERE (NOT ("airport_fee" IS NULL OR trim("airport_fee") = '') AND NOT COALESCE(regexp_full_match(trim("airport_fee"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS unreadable,
  min("airport_fee") FILTER (WHERE (NOT ("airport_fee" IS NULL OR trim("airport_fee") = '') AND NOT COALESCE(regexp_full_match(trim("airport_fee"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) AS example
FROM legacy_trip_text
