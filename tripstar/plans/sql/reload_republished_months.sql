WITH arrivals AS (
  SELECT DISTINCT arrival_id, regexp_extract(file_key, '([^/]*)$', 1) AS file_name FROM file_arrivals
),
republished AS (
  SELECT regexp_extract(file_name, '_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$', 1) AS y,
    regexp_extract(file_name, '_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$', 2) AS m
  FROM arrivals WHERE regexp_matches(file_name, '_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$')
  GROUP BY 1, 2 HAVING count(DISTINCT arrival_id) > 1
),
reloads AS (
  SELECT y, m, row_number() OVER (ORDER BY y, m) AS step FROM republished
  WHERE (y, m) IN (SELECT DISTINCT year, month FROM bronze)
),
sizes AS (
  SELECT r.step, count(*) AS n FROM silver_ordered s JOIN reloads r ON r.y = s.period_year AND r.m = s.period_month
  GROUP BY r.step
),
bases AS (
  SELECT step, (SELECT count(*) FROM silver)
    + COALESCE(sum(n) OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base
  FROM sizes
),
renumbered AS (
  SELECT s.ord, b.base + row_number() OVER (PARTITION BY r.step ORDER BY s.ord) AS new_id
  FROM silver_ordered s JOIN reloads r ON r.y = s.period_year AND r.m = s.period_month JOIN bases b USING (step)
)
SELECT COALESCE(n.new_id, f.trip_id) AS trip_id, f.* EXCLUDE (trip_id)
FROM fact f LEFT JOIN renumbered n ON n.ord = f.trip_id
