WITH rows AS (
  SELECT v.year, v.month, v.fare_amount, b.mean_fare, b.stddev_fare
  FROM verdict v JOIN bounds b USING (year, month, pickup_location_id)
  WHERE v.ok_base AND v.fare_amount IS NOT NULL
),
counts AS (
  SELECT year, month, 2.0 AS sigmas,
    count(*) FILTER (WHERE stddev_fare IS NOT NULL AND fare_amount > mean_fare + 2.0 * stddev_fare) AS outliers
  FROM rows GROUP BY 1, 2
  UNION ALL SELECT year, month, 3.0,
    count(*) FILTER (WHERE stddev_fare IS NOT NULL AND fare_amount > mean_fare + 3.0 * stddev_fare)
  FROM rows GROUP BY 1, 2
  UNION ALL SELECT year, month, 4.0,
    count(*) FILTER (WHERE stddev_fare IS NOT NULL AND fare_amount > mean_fare + 4.0 * stddev_fare)
  FROM rows GROUP BY 1, 2
),
zones AS (SELECT year, month, count(*) AS zones_with_bound FROM bounds WHERE stddev_fare IS NOT NULL GROUP BY 1, 2)
SELECT c.year, c.month, CAST(c.sigmas AS DOUBLE) AS sigmas, c.outliers, COALESCE(z.zones_with_bound, 0) AS zones_with_bound
FROM counts c LEFT JOIN zones z USING (year, month)
