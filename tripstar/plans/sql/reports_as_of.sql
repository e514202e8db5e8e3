WITH dates AS (SELECT unnest(generate_series(TIMESTAMP '2024-08-01', TIMESTAMP '2025-09-01', INTERVAL 1 MONTH)) AS as_of),
arrived AS (
  SELECT regexp_extract(file_key, '_([0-9]{4}-(0[1-9]|1[0-2]))\.parquet$', 1) AS period, min(arrived_at) AS first_arrived_at
  FROM file_arrivals WHERE regexp_matches(file_key, '_[0-9]{4}-(0[1-9]|1[0-2])\.parquet$') GROUP BY period
),
latest AS (
  SELECT as_of, trip_id, total_amount
  FROM dates JOIN (SELECT DISTINCT * FROM trip_fixes) f ON f.fixed_at < as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, trip_id ORDER BY fixed_at DESC, fix_id DESC) = 1
)
SELECT CAST(as_of AS DATE) AS report_date, CAST(year(pickup_date) AS INTEGER) AS year, CAST(month(pickup_date) AS INTEGER) AS month,
  count(*) AS trips, count(l.total_amount) AS corrected_trips, sum(coalesce(l.total_amount, x.total_amount)) AS revenue
FROM dates
JOIN arrived ON first_arrived_at < as_of
JOIN fact x ON strftime(x.pickup_date, '%Y-%m') = period
LEFT JOIN latest l USING (as_of, trip_id)
GROUP BY ALL
