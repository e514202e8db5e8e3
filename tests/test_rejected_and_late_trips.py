"""Quarantine, recovered strays, the daily zone summary and the demand forecast."""

import datetime

import pytest
from tripstar.jobs.lakehouse import fresh_layout, shared_layers, silver_of
from tripstar.jobs.loads import FIRST_HALF
from tripstar.operators.fact import fact_rows
from tripstar.plans import gold, rejects, scenarios, summaries
from tripstar.schemas import RAW_COLUMNS
from tripstar.sources.bronze import scan_bronze
from tripstar.sources.tables import replace_fact_month, scan_fact


@pytest.fixture
def star(spark, small_dir):
    layout = fresh_layout(spark, "test-star")
    gold.gold_full_load(spark, silver_of(spark, small_dir), layout.gold)
    return layout


def test_rebuilding_a_month_replaces_only_its_rejects(spark, small_dir):
    bronze_path, path = shared_layers(spark, small_dir).bronze, f"{fresh_layout(spark, 'test-quarantine').root}/rejected"
    rejects.quarantine_all_months(scan_bronze(spark, bronze_path), path)
    before = sorted(map(str, rejects.scan_quarantine(spark, path).collect()))
    files = set(spark.read.parquet(path).where("month <> '11'").inputFiles())
    rejects.quarantine_month(spark, bronze_path, path, "2024", "11")
    assert sorted(map(str, rejects.scan_quarantine(spark, path).collect())) == before
    assert {f for f in spark.read.parquet(path).inputFiles() if "month=11" not in f} == {f for f in files if "month=11" not in f}


def test_a_row_names_the_first_stage_or_all_rules_it_fails(spark):
    noon = datetime.datetime(2024, 9, 3, 12)
    # Rows made up for the test.
    good = dict.fromkeys(RAW_COLUMNS) | dict(
        VendorID=1, tpep_pickup_datetime=noon, tpep_dropoff_datetime=noon + datetime.timedelta(minutes=9), passenger_count=1.0,
        trip_distance=2.0, RatecodeID=1.0, PULocationID=5, DOLocationID=6, payment_type=1, fare_amount=9.0, tip_amount=1.0,
        total_amount=10.0, source_file="yellow_tripdata_2024-09.parquet", year="2024", month="09",
    )
    rows = [
        good, good,
        good | {"tpep_dropoff_datetime": noon, "trip_distance": None},
        good | {"trip_distance": float("nan"), "passenger_count": 9.0},
        good | {"month": "10"},
        good | {"passenger_count": 9.0, "RatecodeID": 1.5, "total_amount": -1.0},
    ]
    names = [*RAW_COLUMNS, "year", "month"]
    bronze = spark.createDataFrame([tuple(r[c] for c in names) for r in rows], rejects.QUARANTINE_SCHEMA[: len(names)])
    found = [r.reasons for r in rejects.rejected_trips(bronze).collect()]
    assert sorted(found) == ["negative_total,passengers,rate_code", "null_keys", "period", "time_order"]


def test_strays_are_appended_once(spark, small_dir, star):
    bronze_path = shared_layers(spark, small_dir).bronze
    periods = scenarios.stored_periods(spark, bronze_path)
    counts = [scan_fact(spark, star.gold).count()]
    for _ in range(2):
        rejects.recover_stray_trips(spark, scan_bronze(spark, bronze_path), periods, star.gold)
        counts.append(scan_fact(spark, star.gold).count())
    assert counts[0] < counts[1] == counts[2]


def test_summary_rewrites_only_touched_dates(spark, small_dir):
    layout = fresh_layout(spark, "test-summary")
    silver, summary = silver_of(spark, small_dir, with_period=True), f"{layout.root}/zone_days"
    gold.incremental_gold(spark, scenarios.in_periods(silver, FIRST_HALF), layout.gold)
    first = summaries.refresh_zone_days(spark, layout.gold, summary)
    assert summaries.refresh_zone_days(spark, layout.gold, summary) == []
    gold.incremental_gold(spark, silver, layout.gold)
    second = summaries.refresh_zone_days(spark, layout.gold, summary)
    assert first and second and max(first) < min(second)

    # A month that loses all its trips leaves the summary.
    empty = silver.limit(0).select(*[c for c in silver.columns if c not in ("year", "month")])
    dims = gold.load_dimensions(spark, empty, layout.gold)
    replace_fact_month(fact_rows(spark, empty, dims, 0), layout.gold, 2024, 9)
    gone = summaries.refresh_zone_days(spark, layout.gold, summary)
    assert gone and {(d.year, d.month) for d in gone} == {(2024, 9)}
    fresh = summaries.zone_days(scan_fact(spark, layout.gold))
    stored = summaries.scan_zone_days(spark, summary)
    assert stored.select("pickup_date", "pickup_location_id", "trips").exceptAll(fresh.select("pickup_date", "pickup_location_id", "trips")).isEmpty()
    assert stored.count() == fresh.count()
    assert summaries.refresh_zone_days(spark, layout.gold, summary) == []
