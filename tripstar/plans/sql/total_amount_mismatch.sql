WITH t AS (
  SELECT year, month, total_amount - (fare_amount + COALESCE(extra, 0) + COALESCE(mta_tax, 0)
    + COALESCE(tip_amount, 0) + COALESCE(tolls_amount, 0) + COALESCE(improvement_surcharge, 0)
    + COALESCE(congestion_surcharge, 0) + COALESCE(Airport_fee, 0) + COALESCE(cbd_congestion_fee, 0)) AS diff
  FROM bronze
  WHERE total_amount IS NOT NULL AND NOT CAST(total_amount AS VARCHAR) ILIKE '%nan%' AND fare_amount IS NOT NULL AND NOT CAST(fare_amount AS VARCHAR) ILIKE '%nan%'
)
SELECT year, month, count(*) AS tested_rows, count(*) FILTER (WHERE abs(diff) > 0.005) AS mismatched_rows,
  sum(diff) FILTER (WHERE abs(diff) > 0.005) AS net_difference
FROM t GROUP BY year, month
