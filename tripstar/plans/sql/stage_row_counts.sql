SELECT year, month, count(*) AS bronze_rows,
  count(*) FILTER (WHERE ok_time_order) AS after_time_order,
  count(*) FILTER (WHERE ok_time_order AND ok_null_keys) AS after_null_keys,
  count(*) FILTER (WHERE ok_base) AS after_period,
  count(*) FILTER (WHERE kept) AS after_rules,
  count(*) FILTER (WHERE kept) AS silver_rows
FROM judged GROUP BY year, month
