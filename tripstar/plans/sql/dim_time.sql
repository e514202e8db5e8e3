SELECT pickup_hour, row_number() OVER (ORDER BY pickup_hour) AS time_id FROM (SELECT DISTINCT pickup_hour FROM silver)
