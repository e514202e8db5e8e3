SELECT * FROM fact ORDER BY trip_id LIMIT 5
