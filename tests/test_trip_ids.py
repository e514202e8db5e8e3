"""Trip ids stay unique whatever stops a load. All trips are made up."""

import datetime

import pytest

from tripstar.jobs.lakehouse import fresh_layout
from tripstar.plans import gold, rejects
from tripstar.schemas import BRONZE_SCHEMA, SILVER_STORED_SCHEMA
from tripstar.sources.tables import highest_trip_id, scan_fact

PERIODS = [(2024, 9), (2024, 10)]


def silver_rows(spark, days):
    row = dict.fromkeys(SILVER_STORED_SCHEMA.names) | dict(
        rate_code="jfk", payment_type="cash", pickup_location_id=4, dropoff_location_id=7, pickup_hour=12, fare_amount=9.0,
    )
    rows = []
    for day in days:
        noon = datetime.datetime.fromisoformat(f"{day} 12:00")
        rows.append(row | dict(pickup_datetime=noon, pickup_date=noon.date(), year=day[:4], month=day[5:7]))
    return spark.createDataFrame([tuple(r[c] for c in SILVER_STORED_SCHEMA.names) for r in rows], SILVER_STORED_SCHEMA)


def bronze_trips(spark, trips):
    """Trips by pickup day, month of their file and fare."""
    rows = []
    for day, filed, fare in trips:
        noon = datetime.datetime.fromisoformat(f"{day} 12:00")
        row = dict.fromkeys(BRONZE_SCHEMA.names) | dict(
            VendorID=1, tpep_pickup_datetime=noon, tpep_dropoff_datetime=noon + datetime.timedelta(minutes=9), passenger_count=1.0, trip_distance=2.0,
            RatecodeID=1.0, PULocationID=5, DOLocationID=6, payment_type=1, fare_amount=fare, tip_amount=0.0, total_amount=fare,
            source_file=f"yellow_tripdata_{filed}.parquet", year=filed[:4], month=filed[5:],
        )
        rows.append(tuple(row[c] for c in BRONZE_SCHEMA.names))
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def strays(spark):
    filed = [("2024-09-03", "2024-09", 10.0), ("2024-09-04", "2024-09", 10.0)]
    return bronze_trips(spark, [*filed, ("2024-09-30", "2024-10", 50.0), ("2024-09-29", "2024-10", 9.0), ("2024-09-29", "2024-10", 10.0)])


def test_where_all_fares_are_equal_that_fare_is_the_bound(spark):
    assert sorted(r["fare_amount"] for r in rejects.valid_strays(strays(spark), PERIODS).collect()) == [9.0, 10.0]


@pytest.mark.parametrize("stop_at", ["load_dimensions", "write_fact", "mark_finished"])
def test_a_stopped_recovery_is_completed_after_another_load(spark, monkeypatch, stop_at):
    path = fresh_layout(spark, "test-ids").gold
    gold.incremental_gold(spark, silver_rows(spark, ["2024-09-03", "2024-09-04"]), path)

    def stop(*_):
        raise InterruptedError

    monkeypatch.setattr(rejects, stop_at, stop)
    with pytest.raises(InterruptedError):
        rejects.recover_stray_trips(spark, strays(spark), PERIODS, path)
    monkeypatch.undo()
    gold.incremental_gold(spark, silver_rows(spark, ["2024-10-05", "2024-10-05"]), path)
    for _ in range(2):
        rejects.recover_stray_trips(spark, strays(spark), PERIODS, path)
    rows = scan_fact(spark, path).collect()
    assert sorted(r["pickup_date"].isoformat()[5:] for r in rows) == ["09-03", "09-04", "09-29", "09-29", "10-05", "10-05"]
    ids = [r["trip_id"] for r in rows]
    assert len(set(ids)) == 6 and highest_trip_id(spark, path) >= max(ids)


def test_a_star_without_marks_is_searched_for_its_highest_id(spark):
    path = fresh_layout(spark, "test-ids").gold
    assert highest_trip_id(spark, path) == 0
    gold.gold_full_load(spark, silver_rows(spark, ["2024-09-03"] * 3), path)
    scan_fact(spark, path).write.partitionBy("pickup_date").parquet(f"{path}-copy/fact_trips/pickup_month=2024-09")
    assert highest_trip_id(spark, path) == highest_trip_id(spark, f"{path}-copy") == 3
