SELECT vendor_id, count(*) AS bronze_rows, count(*) FILTER (WHERE kept) AS kept_rows,
  count(*) FILTER (WHERE kept) / count(*) AS kept_share
FROM judged GROUP BY vendor_id
