SELECT PULocationID AS pickup_location_id, count(*) AS trips,
  sum(CASE WHEN CAST(fare_amount AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE fare_amount END) AS fare_total, sum(total_amount) AS revenue
FROM trip_records WHERE PULocationID IS NOT NULL GROUP BY 1
