WITH a AS (
  SELECT DISTINCT arrival_id, arrived_at, size_bytes, regexp_extract(file_key, '([^/]*)$', 1) AS file_name
  FROM file_arrivals
), v AS (
  SELECT *, CAST(regexp_extract(file_name, '_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$', 1) AS INTEGER) AS year,
    CAST(regexp_extract(file_name, '_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$', 2) AS INTEGER) AS month,
    row_number() OVER (PARTITION BY regexp_extract(file_name, '_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$', 0)
      ORDER BY arrived_at DESC, arrival_id DESC) AS rn
  FROM a WHERE regexp_matches(file_name, '_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$')
)
SELECT year, month, count(DISTINCT arrival_id) AS arrivals, min(arrived_at) AS first_arrived_at,
  max(arrival_id) FILTER (WHERE rn = 1) AS latest_arrival_id, max(arrived_at) AS latest_arrived_at,
  max(file_name) FILTER (WHERE rn = 1) AS latest_file_name, max(size_bytes) FILTER (WHERE rn = 1) AS latest_size_bytes
FROM v GROUP BY year, month
