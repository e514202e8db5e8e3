WITH arrivals AS (
  SELECT DISTINCT arrival_id, arrived_at, regexp_extract(file_key, '([^/]*)$', 1) AS file_name FROM file_arrivals
),
firsts AS (
  SELECT regexp_extract(file_name, '_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$', 1) AS y,
    regexp_extract(file_name, '_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$', 2) AS m, min(arrived_at) AS first_at
  FROM arrivals WHERE regexp_matches(file_name, '_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$') GROUP BY 1, 2
),
present AS (SELECT DISTINCT period_year AS y, period_month AS m FROM silver),
runs AS (
  SELECT p.y, p.m, CAST(row_number() OVER (ORDER BY f.first_at NULLS LAST, p.y, p.m) AS INTEGER) AS arrival_rank
  FROM present p LEFT JOIN firsts f USING (y, m)
),
per_month AS (
  SELECT r.arrival_rank, r.y, r.m, max(s.pickup_date) AS last_date
  FROM runs r LEFT JOIN silver s ON s.period_year = r.y AND s.period_month = r.m GROUP BY 1, 2, 3
),
marks AS (
  SELECT *, max(last_date) OVER (ORDER BY arrival_rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM per_month
)
SELECT k.arrival_rank, CAST(k.y AS INTEGER) AS year, CAST(k.m AS INTEGER) AS month,
  (SELECT count(*) FROM silver s WHERE s.period_year = k.y AND s.period_month = k.m) AS silver_rows,
  k.mark AS high_water_mark,
  (SELECT count(*) FROM silver s WHERE s.period_year = k.y AND s.period_month = k.m AND s.pickup_date <= k.mark) AS skipped_rows
FROM marks k
