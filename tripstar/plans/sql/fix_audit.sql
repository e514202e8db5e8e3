WITH f AS (SELECT DISTINCT * FROM trip_fixes),
n AS (SELECT count(*) AS trips FROM silver),
ranked AS (
  SELECT f.*, row_number() OVER (PARTITION BY trip_id ORDER BY fixed_at DESC, fix_id DESC) AS rn FROM f
),
s AS (
  SELECT trip_id, CASE WHEN trip_id IS NULL THEN 'null_trip'
    WHEN trip_id < 1 OR trip_id > (SELECT trips FROM n) THEN 'unmatched'
    WHEN rn = 1 THEN 'applied' ELSE 'superseded' END AS status
  FROM ranked
)
SELECT status, count(*) AS fixes, count(DISTINCT trip_id) AS trips FROM s GROUP BY status
