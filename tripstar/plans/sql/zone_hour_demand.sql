SELECT pickup_location_id, pickup_hour, count(*) AS trips, sum(total_amount) AS revenue,
  count(*) / sum(count(*)) OVER (PARTITION BY pickup_location_id) AS zone_share
FROM silver GROUP BY 1, 2
