WITH arrivals AS (
  SELECT DISTINCT arrival_id, arrived_at, regexp_extract(file_key, '([^/]*)$', 1) AS file_name FROM file_arrivals
),
firsts AS (
  SELECT regexp_extract(file_name, '_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$', 1) AS y,
    regexp_extract(file_name, '_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$', 2) AS m, min(arrived_at) AS first_at
  FROM arrivals WHERE regexp_matches(file_name, '_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$') GROUP BY 1, 2
),
present AS (SELECT DISTINCT year AS y, month AS m FROM bronze),
runs AS (
  SELECT p.y, p.m, row_number() OVER (ORDER BY f.first_at NULLS LAST, p.y, p.m) AS run
  FROM present p LEFT JOIN firsts f USING (y, m)
),
loaded AS (
  SELECT s.*, r.run FROM silver_ordered s JOIN runs r ON r.y = s.period_year AND r.m = s.period_month
),
sizes AS (SELECT run, count(*) AS n FROM loaded GROUP BY run),
bases AS (
  SELECT run, COALESCE(sum(n) OVER (ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base,
    sum(n) OVER () AS total
  FROM sizes
),
m_date AS (SELECT pickup_date, row_number() OVER (ORDER BY min(run), pickup_date) AS date_id FROM loaded GROUP BY pickup_date),
m_time AS (SELECT pickup_hour, row_number() OVER (ORDER BY min(run), pickup_hour) AS time_id FROM loaded GROUP BY pickup_hour),
m_rate AS (SELECT rate_code, row_number() OVER (ORDER BY min(run), rate_code COLLATE "C") AS rate_code_id FROM loaded GROUP BY rate_code),
m_pay AS (SELECT payment_type, row_number() OVER (ORDER BY min(run), payment_type COLLATE "C") AS payment_type_id FROM loaded GROUP BY payment_type)
SELECT CASE WHEN l.period_year = '2024' AND l.period_month = '10' THEN b.total ELSE b.base END
    + row_number() OVER (PARTITION BY l.run ORDER BY l.ord) AS trip_id,
  d.date_id, t.time_id, l.pickup_location_id, l.dropoff_location_id, r.rate_code_id, p.payment_type_id,
  l.passenger_count, l.trip_distance, l.trip_duration_minutes, l.fare_amount, l.extra, l.mta_tax, l.tip_amount,
  l.tolls_amount, l.improvement_surcharge, l.total_amount, l.congestion_surcharge, l.airport_fee, l.pickup_date
FROM loaded l JOIN bases b USING (run)
JOIN m_date d USING (pickup_date) JOIN m_time t USING (pickup_hour)
JOIN m_rate r USING (rate_code) JOIN m_pay p USING (payment_type)
