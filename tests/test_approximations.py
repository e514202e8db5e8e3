"""Approximate aggregates stay within their stated error of exact answers."""

import math

from pyspark.sql import functions as F

from tripstar.jobs.lakehouse import silver_of
from tripstar.plans import analytics as a


def _rank_ok(values, picked, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == picked]
    return any(abs(r - target) <= 0.01 * n + 1e-9 for r in ranks)


def test_median_fare_rank_error(spark, small_dir):
    silver = silver_of(spark, small_dir)
    medians = {r[0]: r[2] for r in a.approx_median_fare_by_zone(silver).collect()}
    fares = silver.groupBy("pickup_location_id").agg(F.collect_list("fare_amount").alias("f")).collect()
    for zone, values in ((r[0], r[1]) for r in fares):
        assert _rank_ok(values, medians[zone], 0.5), zone


def test_duration_percentiles_rank_error(spark, small_dir):
    silver = silver_of(spark, small_dir)
    got = {r[0]: r for r in a.approx_duration_percentiles_by_hour(silver).collect()}
    durations = silver.groupBy("pickup_hour").agg(F.collect_list("trip_duration_minutes").alias("d")).collect()
    for hour, values in ((r[0], r[1]) for r in durations):
        row = got[hour]
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, row[col], q), (hour, col)


def test_distinct_pairs_within_five_percent(spark, medium_dir):
    silver = silver_of(spark, medium_dir)
    exact = {
        (r[0], r[1]): r[2]
        for r in silver.groupBy(F.year("pickup_date"), F.month("pickup_date"))
        .agg(F.countDistinct("pickup_location_id", "dropoff_location_id"))
        .collect()
    }
    for r in a.approx_distinct_zone_pairs_by_month(silver).collect():
        assert abs(r["approx_pairs"] - exact[(r["year"], r["month"])]) <= 0.05 * exact[(r["year"], r["month"])]
