WITH c AS (
  SELECT h AS window_start, greatest(pickup_datetime, h) AS a, least(dropoff_datetime, h + INTERVAL 1 HOUR) AS b
  FROM (SELECT pickup_datetime, dropoff_datetime,
    unnest(range(date_trunc('hour', pickup_datetime), dropoff_datetime, INTERVAL 1 HOUR)) AS h FROM silver)
),
-- The most trips are under way when one of them begins.
p AS (SELECT x.window_start, x.a, count(*) AS n FROM (SELECT DISTINCT window_start, a FROM c) x
  JOIN c ON c.window_start = x.window_start AND c.a <= x.a AND c.b > x.a GROUP BY ALL),
m AS (SELECT window_start, sum(epoch_us(b) - epoch_us(a)) / 60000000 AS trip_minutes FROM c GROUP BY window_start)
SELECT window_start, max(n) AS peak_in_progress, any_value(trip_minutes) AS trip_minutes FROM p JOIN m USING (window_start) GROUP BY window_start
