WITH w AS (
  SELECT * FROM (SELECT f.*, row_number() OVER (PARTITION BY trip_id ORDER BY fixed_at DESC, fix_id DESC) AS rn FROM trip_fixes f)
  WHERE rn = 1 AND trip_id IS NOT NULL
)
SELECT x.pickup_date, x.pickup_location_id, count(*) AS trips,
  sum(COALESCE(w.total_amount, x.total_amount)) AS revenue,
  sum(COALESCE(w.fare_amount, x.fare_amount)) AS fares,
  sum(COALESCE(w.tip_amount, x.tip_amount)) AS tips
FROM fact x LEFT JOIN w ON w.trip_id = x.trip_id
GROUP BY ALL
