WITH counts AS (
  SELECT year, month,
    count(*) FILTER (WHERE NOT ok_time_order) AS time_order,
    count(*) FILTER (WHERE ok_time_order AND NOT ok_null_keys) AS null_keys,
    count(*) FILTER (WHERE ok_time_order AND ok_null_keys AND NOT ok_period) AS period,
    count(*) FILTER (WHERE ok_base AND NOT ok_distance) AS distance,
    count(*) FILTER (WHERE ok_base AND NOT ok_negative_fare) AS negative_fare,
    count(*) FILTER (WHERE ok_base AND NOT ok_negative_tip) AS negative_tip,
    count(*) FILTER (WHERE ok_base AND NOT ok_negative_total) AS negative_total,
    count(*) FILTER (WHERE ok_base AND NOT ok_passengers) AS passengers,
    count(*) FILTER (WHERE ok_base AND NOT ok_payment_code) AS payment_code,
    count(*) FILTER (WHERE ok_base AND NOT ok_dispute) AS dispute,
    count(*) FILTER (WHERE ok_base AND NOT ok_fare_bound) AS fare_bound,
    count(*) FILTER (WHERE ok_base AND NOT ok_rate_code) AS rate_code,
    count(*) FILTER (WHERE ok_base AND NOT ok_duration) AS duration
  FROM judged GROUP BY year, month
)
SELECT year, month, rule, failed FROM (
  UNPIVOT counts ON time_order, null_keys, period, distance, negative_fare, negative_tip, negative_total,
    passengers, payment_code, dispute, fare_bound, rate_code, duration
  INTO NAME rule VALUE failed)
