WITH a AS (SELECT DISTINCT arrival_id, regexp_extract(file_key, '([^/]*)$', 1) AS file_name FROM file_arrivals)
SELECT arrival_id, file_name,
  CASE WHEN regexp_matches(file_name, '_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$')
    THEN CAST(regexp_extract(file_name, '_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$', 1) AS INTEGER) END AS year,
  CASE WHEN regexp_matches(file_name, '_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$')
    THEN CAST(regexp_extract(file_name, '_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$', 2) AS INTEGER) END AS month,
  regexp_matches(file_name, '_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$') AS valid
FROM a
