"""The physical plans prune partitions, broadcast bounded lookups and run no
Python on executors."""

from tripstar.jobs import analyses, loads
from tripstar.jobs.lakehouse import shared_layers, silver_of, star_of
from tripstar.operators.fact import lookup_keys
from tripstar.sources.bronze import scan_bronze_month


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_scan_prunes_partitions(spark, small_dir):
    layout = shared_layers(spark, small_dir)
    plan = _plan(scan_bronze_month(spark, layout.bronze, "2024", "11"))
    assert "PartitionFilters" in plan and "2024" in plan


def test_fact_lookups_broadcast(spark, small_dir):
    star = star_of(spark, small_dir)
    keyed = lookup_keys(silver_of(spark, small_dir), {k: v for k, v in star.items() if k != "fact_trips"})
    assert _plan(keyed).count("BroadcastHashJoin") >= 4


def test_no_python_evaluation(spark, small_dir):
    for df in (analyses.peak_hours(spark, small_dir), loads.silver_all_months(spark, small_dir)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_hot_zone_is_not_a_window_partition(spark):
    """A zone holding a third of all trips: the fare statistics aggregate
    partially before the shuffle and are broadcast back, with no window
    partitioned by zone."""
    import datetime as dt

    from tripstar.operators.clean import silver_rows
    from tripstar.schemas import BRONZE_SCHEMA

    base = dict(
        VendorID=2, passenger_count=1.0, trip_distance=2.0, RatecodeID=1.0, store_and_fwd_flag="N",
        DOLocationID=5, payment_type=1, extra=0.0, mta_tax=0.5, tip_amount=1.0, tolls_amount=0.0,
        improvement_surcharge=1.0, total_amount=15.0, congestion_surcharge=2.5, Airport_fee=0.0,
        cbd_congestion_fee=None, source_file="yellow_tripdata_2024-11.parquet", year="2024", month="11",
    )
    # Made-up trips; every third one picks up in zone 161.
    rows = []
    for i in range(900):
        zone = 161 if i % 3 == 0 else 1 + i % 50
        t = dt.datetime(2024, 11, 1 + i % 28, 8, i % 60)
        rows.append(dict(base, PULocationID=zone, fare_amount=10.0 + i % 7,
                         tpep_pickup_datetime=t, tpep_dropoff_datetime=t + dt.timedelta(minutes=12)))
    bronze = spark.createDataFrame([tuple(r.get(c) for c in BRONZE_SCHEMA.fieldNames()) for r in rows], BRONZE_SCHEMA)
    silver = silver_rows(bronze)
    plan = _plan(silver)
    assert "BroadcastHashJoin" in plan
    assert "Window" not in plan
    assert silver.where("pickup_location_id = 161").count() == 300
