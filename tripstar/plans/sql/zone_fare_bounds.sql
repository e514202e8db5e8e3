SELECT year, month, pickup_location_id, fares, mean_fare, stddev_fare, upper_bound FROM bounds
