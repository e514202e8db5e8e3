WITH f AS (
  SELECT * FROM (SELECT DISTINCT * FROM trip_fixes) QUALIFY row_number() OVER (PARTITION BY trip_id, fixed_at ORDER BY fix_id DESC) = 1
),
v AS (
  SELECT x.trip_id, f.fixed_at, COALESCE(f.fare_amount, x.fare_amount) AS fare_amount, COALESCE(f.tip_amount, x.tip_amount) AS tip_amount,
    COALESCE(f.tolls_amount, x.tolls_amount) AS tolls_amount, COALESCE(f.total_amount, x.total_amount) AS total_amount, fix_id, fixed_by, reason
  FROM fact x JOIN f ON f.trip_id = x.trip_id
  UNION ALL
  SELECT trip_id, NULL, fare_amount, tip_amount, tolls_amount, total_amount, NULL, NULL, NULL
  FROM fact WHERE trip_id IN (SELECT trip_id FROM trip_fixes)
)
SELECT trip_id, row_number() OVER w - 1 AS version, fixed_at AS valid_from, lead(fixed_at) OVER w AS valid_to,
  fare_amount, tip_amount, tolls_amount, total_amount, fix_id, fixed_by, reason
FROM v WINDOW w AS (PARTITION BY trip_id ORDER BY fixed_at NULLS FIRST)
