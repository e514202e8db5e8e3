WITH first_half AS (
  SELECT max(pickup_date) AS mark FROM silver WHERE period_year = '2024' AND period_month >= '07'
),
loaded AS (
  SELECT s.*, CASE WHEN s.period_year = '2024' AND s.period_month >= '07' THEN 1 ELSE 2 END AS run
  FROM silver_ordered s
  WHERE (s.period_year = '2024' AND s.period_month >= '07') OR s.pickup_date > (SELECT mark FROM first_half)
),
sizes AS (SELECT run, count(*) AS n FROM loaded GROUP BY run),
bases AS (
  SELECT run, COALESCE(sum(n) OVER (ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base FROM sizes
),
m_date AS (SELECT pickup_date, row_number() OVER (ORDER BY min(run), pickup_date) AS date_id FROM loaded GROUP BY pickup_date),
m_time AS (SELECT pickup_hour, row_number() OVER (ORDER BY min(run), pickup_hour) AS time_id FROM loaded GROUP BY pickup_hour),
m_rate AS (SELECT rate_code, row_number() OVER (ORDER BY min(run), rate_code COLLATE "C") AS rate_code_id FROM loaded GROUP BY rate_code),
m_pay AS (SELECT payment_type, row_number() OVER (ORDER BY min(run), payment_type COLLATE "C") AS payment_type_id FROM loaded GROUP BY payment_type)
SELECT b.base + row_number() OVER (PARTITION BY l.run ORDER BY l.ord) AS trip_id,
  d.date_id, t.time_id, l.pickup_location_id, l.dropoff_location_id, r.rate_code_id, p.payment_type_id,
  l.passenger_count, l.trip_distance, l.trip_duration_minutes, l.fare_amount, l.extra, l.mta_tax, l.tip_amount,
  l.tolls_amount, l.improvement_surcharge, l.total_amount, l.congestion_surcharge, l.airport_fee, l.pickup_date
FROM loaded l JOIN bases b USING (run)
JOIN m_date d USING (pickup_date) JOIN m_time t USING (pickup_hour)
JOIN m_rate r USING (rate_code) JOIN m_pay p USING (payment_type)
