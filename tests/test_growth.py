"""Work that must not grow faster than the trips. All trips are made up."""

import datetime
import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from tripstar.jobs.lakehouse import fresh_layout, shared_layers
from tripstar.plans.reports import duplicate_trip_report
from tripstar.plans.scenarios import compare_stars
from tripstar.plans.silver import silver_all_months, silver_month
from tripstar.schemas import DIMENSION_SCHEMAS, FACT_STORED_SCHEMA, TRIP_RECORD_SCHEMA
from tripstar.sources.bronze import land_monthly_files
from tripstar.sources.tables import table_exists, write_silver
from tripstar.streaming import aggregates as agg
from tripstar.streaming.sinks import run_until_caught_up


def raw_trips(spark, days):
    rows = []
    for day in days:
        noon = datetime.datetime.fromisoformat(f"{day} 12:00")
        row = dict.fromkeys(TRIP_RECORD_SCHEMA.names) | dict(
            VendorID=1, tpep_pickup_datetime=noon, tpep_dropoff_datetime=noon + datetime.timedelta(minutes=9), passenger_count=1.0, trip_distance=2.0,
            RatecodeID=1.0, PULocationID=5, DOLocationID=6, payment_type=1, fare_amount=9.0, tip_amount=0.0, total_amount=9.0,
            source_file=f"yellow_tripdata_{day[:7]}.parquet",
        )
        rows.append(tuple(row[c] for c in TRIP_RECORD_SCHEMA.names))
    return spark.createDataFrame(rows, TRIP_RECORD_SCHEMA)


def test_layers_are_built_only_when_asked_for(spark):
    data_dir = fresh_layout(spark, "test-layers").root
    raw_trips(spark, ["2024-09-03", "2024-09-04"]).write.parquet(f"{data_dir}/trip_records.parquet")
    layout = shared_layers(spark, data_dir, "bronze")
    assert table_exists(spark, layout.bronze) and not table_exists(spark, layout.silver)
    assert shared_layers(spark, data_dir, "silver") == layout
    assert table_exists(spark, layout.silver) and not table_exists(spark, layout.gold)
    assert shared_layers(spark, data_dir) == layout and table_exists(spark, layout.gold)


def test_tasks_can_share_the_trips_of_one_month(spark):
    layout, every = fresh_layout(spark, "test-share"), fresh_layout(spark, "test-share-all")
    measures = ["trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "total_amount", "congestion_surcharge"]
    trips = raw_trips(spark, ["2024-09-03"]).crossJoin(spark.range(200_000).coalesce(1)).withColumns({c: F.rand(k) for k, c in enumerate(measures)})
    land_monthly_files(trips.coalesce(1), layout.bronze)
    silver_month(spark, layout.bronze, layout.silver, "2024", "09")
    silver_all_months(spark, layout.bronze, every.silver)
    for path in (layout.bronze, layout.silver, every.silver):
        files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{path}/year=2024/month=09/*.parquet")]
        groups = [m.row_group(k).num_rows for m in files for k in range(m.num_row_groups)]
        assert sum(groups) == 200_000 and max(groups) < 150_000


def test_silver_writes_leave_the_session_as_it_was(spark):
    limit = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(limit)
    write_silver(spark.range(1).selectExpr("id", "'2024' AS year", "'09' AS month"), fresh_layout(spark, "test-limit").silver)
    assert spark.conf.get(limit) == before


def test_old_trips_count_wherever_their_file_comes_in_a_run(spark):
    """A month split into many files is one batch, so no file is late."""
    root = fresh_layout(spark, "test-files").root
    for k, day in enumerate(["2025-03-01", "2025-03-02", "2024-09-01", "2024-09-02"]):
        raw_trips(spark, [day]).coalesce(1).write.parquet(f"{root}/landing/{k}")
    counts = agg.hourly_trip_counts(agg.read_trip_stream(spark, f"{root}/landing/*"), "2024-06-01 00:00:00", "2025-08-01 00:00:00")
    run_until_caught_up(counts, f"{root}/sink", f"{root}/checkpoint")
    stored = spark.read.parquet(f"{root}/sink")
    assert stored.count() == 4 and stored.select("batch_id").distinct().count() == 1


def test_stars_differ_when_a_trip_is_stored_twice(spark):
    root = fresh_layout(spark, "test-stars").root
    trip = tuple(dict.fromkeys(FACT_STORED_SCHEMA.names, None).values())
    for name, copies in (("one", 1), ("two", 2), ("again", 1)):
        for dim, schema in DIMENSION_SCHEMAS.items():
            spark.createDataFrame([], schema).write.parquet(f"{root}/{name}/{dim}")
        spark.createDataFrame([trip] * copies, FACT_STORED_SCHEMA).write.parquet(f"{root}/{name}/fact_trips")
    same = lambda a, b: {r["table_name"]: r["ids_match"] for r in compare_stars(spark, f"{root}/{a}", f"{root}/{b}").collect()}["fact_trips"]
    assert same("one", "again") and not same("one", "two") and not same("two", "one")


def test_landing_keeps_no_rows_to_sort_them(spark, monkeypatch):
    settings = []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda writer, path: settings.append(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    land_monthly_files(raw_trips(spark, ["2024-09-03", "2024-10-04"]), "unused")
    assert settings == ["50"] and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_copies_are_counted_in_several_parts_for_each_split(spark):
    """No task holds all the different rows of a split."""
    trips = raw_trips(spark, ["2024-09-03", "2024-09-03", "2024-09-03", "2024-09-04", "2024-10-04"]).repartition(3)
    report = duplicate_trip_report(trips)
    assert sorted(map(tuple, report.collect())) == [("2024", "09", 4, 1, 2), ("2024", "10", 1, 0, 0)]
    assert "24), REPARTITION_BY_NUM" in report._jdf.queryExecution().executedPlan().toString()
