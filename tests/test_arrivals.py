"""Month files as they really arrive: in parts, again, and with other columns.

All trips here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripstar.functions.timeparts import trip_duration_minutes
from tripstar.jobs import streams
from tripstar.jobs.lakehouse import fresh_layout, silver_of
from tripstar.plans import gold as g
from tripstar.schemas import FACT_COLUMNS, TRIP_RECORD_SCHEMA
from tripstar.sources.bronze import MalformedFileName, scan_bronze
from tripstar.sources.deliveries import land_months, land_plain_files
from tripstar.sources.tables import scan_fact, scan_silver, table_exists
from tripstar.streaming.aggregates import hourly_trip_counts, instant_wall_clock, wall_clock_instant
from tripstar.streaming.ingest import ingest_on_arrival

NAME = "yellow_tripdata_2024-09.parquet"


def trips(spark, fares, month=9, minutes=10):
    rows = []
    for i, fare in enumerate(fares):
        start = dt.datetime(2024, month, 1 + i % 28, 8)
        rows.append((1, start, start + dt.timedelta(minutes=minutes), 1.0, 2.0, 1.0, "N", 7, 8, 1, float(fare), *[0.0] * 5, float(fare), 0.0, 0.0, 0.0, None))
    return spark.createDataFrame(rows, TRIP_RECORD_SCHEMA).drop("source_file").coalesce(1)


def fares(df):
    return sorted(r["fare_amount"] for r in df.select("fare_amount").collect())


def run(spark, layout):
    ingest_on_arrival(spark, f"{layout.root}/landing", layout.bronze, layout.silver, layout.gold, f"{layout.root}/checkpoint", files_per_batch=1)
    return fares(scan_fact(spark, layout.gold))


def test_a_month_in_several_files_and_runs_keeps_all_rows(spark):
    layout = fresh_layout(spark, "test-parts")
    landing = f"{layout.root}/landing"
    trips(spark, [10, 11]).write.parquet(f"{landing}/a/{NAME}")
    trips(spark, [12, 13]).write.mode("append").parquet(f"{landing}/a/{NAME}")
    assert run(spark, layout) == [10, 11, 12, 13]
    trips(spark, [14, 15]).write.mode("append").parquet(f"{landing}/a/{NAME}")
    assert run(spark, layout) == [10, 11, 12, 13, 14, 15]
    trips(spark, [20, 21]).write.parquet(f"{landing}/b/{NAME}")  # published again
    assert run(spark, layout) == [20, 21]


def test_a_malformed_name_stops_the_run_and_is_named(spark):
    layout = fresh_layout(spark, "test-malformed")
    trips(spark, [10]).write.parquet(f"{layout.root}/landing/yellow_tripdata_2024-13.parquet")
    with pytest.raises(Exception, match="2024-13"):
        run(spark, layout)
    assert not g.read_star(spark, layout.gold)["fact_trips"].count()


def test_months_of_other_types_and_new_columns_land_together(spark):
    layout = fresh_layout(spark, "test-types")
    landing = f"{layout.root}/landing"
    whole = trips(spark, [10, 11]).withColumn("passenger_count", F.lit(1).cast("long"))
    whole.write.parquet(f"{landing}/{NAME}")
    trips(spark, [12, 13], month=10).withColumn("newFee", F.lit(0.5)).write.parquet(f"{landing}/{NAME.replace('09', '10')}")
    land_months(spark, landing, layout.bronze, {("2024", "09"), ("2024", "10")})
    assert fares(scan_bronze(spark, layout.bronze)) == [10, 11, 12, 13]
    for month in (9, 10):
        g.bronze_to_gold(spark, layout.bronze, layout.silver, layout.gold, 2024, month)
    assert fares(scan_silver(spark, layout.silver)) == [10, 11, 12, 13]
    stored = spark.read.parquet(f"{layout.silver}/year=2024/month=10")
    assert {r["new_fee"] for r in stored.collect()} == {"0.5"}


def test_a_month_reloaded_without_a_valid_row_is_empty(spark):
    layout = fresh_layout(spark, "test-empty-month")
    landing = f"{layout.root}/landing"
    trips(spark, [10, 11]).write.parquet(f"{landing}/a/{NAME}")
    assert run(spark, layout) == [10, 11]
    trips(spark, [10, 11], minutes=0).write.parquet(f"{landing}/b/{NAME}")
    assert run(spark, layout) == []
    assert scan_silver(spark, layout.silver).count() == 0


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_durations_and_hours_ignore_the_session_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = [("2025-03-09 02:10:00", "2025-03-09 03:20:00"), ("2024-11-03 00:30:00", "2024-11-03 02:30:00")]
        df = spark.createDataFrame(times, "a string, b string").select(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz"))
        assert sorted(r[0] for r in df.select(trip_duration_minutes(F.col("a"), F.col("b"))).collect()) == [70.0, 120.0]
        same = df.where(instant_wall_clock(wall_clock_instant(F.col("a"))) == F.col("a"))
        assert same.count() == 2
        counts = hourly_trip_counts(df.select(F.col("a").alias("tpep_pickup_datetime"), F.lit(1.0).alias("total_amount")), "2024-01-01", "2026-01-01")
        assert {str(r["window_start"]) for r in counts.collect()} == {"2025-03-09 02:00:00", "2024-11-03 00:00:00"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_streamed_ingest_equals_silver(spark, small_dir):
    fact, silver = streams.ingest_on_arrival(spark, small_dir), silver_of(spark, small_dir)
    cols = [c for c in FACT_COLUMNS if not c.endswith("_id") or c.endswith("location_id")]
    assert fact.count() == silver.count() == fact.select("trip_id").distinct().count()
    assert fact.select(*cols).exceptAll(silver.select(*cols)).count() == 0


def test_malformed_name_error_is_the_landing_error():
    from tripstar.sources.deliveries import delivery_of

    with pytest.raises(MalformedFileName):
        delivery_of("/landing/yellow_tripdata_2024-13.parquet")
    assert delivery_of(f"/landing/file={NAME}/part-0.parquet")[:3] == (NAME, "2024", "09")


def test_plain_files_of_different_types_become_one_table(spark, tmp_path):
    # Files made up for the test.
    landing, layout = str(tmp_path / "landing"), fresh_layout(spark, "test-plain")
    noon = "timestamp_ntz'2024-09-03 12:00' AS TPEP_pickup_datetime"
    files = {
        "2024/09/y_2024-09.parquet": f"SELECT 1.5D AS passenger_count, {noon}, 7 AS zoneCode",
        "2024/10/y_2024-10.parquet": "SELECT 2L AS Passenger_Count, 'a' AS ZoneCode, 9L AS vendorRef UNION ALL SELECT NULL, NULL, NULL",
    }
    for name, sql in files.items():
        spark.sql(sql).write.parquet(f"{landing}/{name}")
    land_plain_files(spark, landing, layout.bronze)
    got = spark.read.option("mergeSchema", "true").parquet(layout.bronze)
    assert dict(got.dtypes)["vendorRef"] == "bigint" and dict(got.dtypes)["zoneCode"] == "string"
    rows = {(r["passenger_count"], r["zoneCode"], r["vendorRef"], r["month"]) for r in got.collect()}
    assert {(*r[:3], int(r[3])) for r in rows} == {(1.5, "7", None, 9), (2.0, "a", 9, 10), (None, None, None, 10)}

    spark.sql("SELECT 1L AS passenger_count").write.parquet(f"{landing}/2024/11/y_2024-13.parquet")
    with pytest.raises(MalformedFileName):
        land_plain_files(spark, landing, f"{layout.root}/other")
    assert not table_exists(spark, f"{layout.root}/other")
