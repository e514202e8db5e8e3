"""Multi-run behaviour of the star loads on sf0.001."""

from pyspark.sql import functions as F

from tripstar.jobs.lakehouse import fresh_layout, raw_fixes, raw_trips, silver_of
from tripstar.plans import gold as g
from tripstar.plans import scenarios as sc
from tripstar.schemas import FACT_COLUMNS
from tripstar.sources.bronze import MalformedFileName, land_monthly_files, scan_bronze
from tripstar.sources.tables import scan_dimension, scan_fact, table_exists

FIRST_HALF = [(2024, m) for m in range(7, 13)]


def test_landing_twice_gives_same_rows_and_bad_names_write_nothing(spark, small_dir):
    layout = fresh_layout(spark, "test-land")
    raw = raw_trips(spark, small_dir)
    land_monthly_files(raw, layout.bronze)
    land_monthly_files(raw, layout.bronze)
    assert scan_bronze(spark, layout.bronze).count() == raw.count()
    bad = raw.limit(5).withColumn("source_file", F.lit("yellow_tripdata_2024-13.parquet"))
    other = fresh_layout(spark, "test-land-bad")
    try:
        land_monthly_files(bad, other.bronze)
        raise AssertionError("malformed name accepted")
    except MalformedFileName:
        pass
    assert not table_exists(spark, other.bronze)


def test_incremental_runs_keep_ids_and_rerun_adds_nothing(spark, small_dir):
    layout = fresh_layout(spark, "test-incremental")
    silver = silver_of(spark, small_dir, with_period=True)
    first = g.incremental_gold(spark, sc.in_periods(silver, FIRST_HALF), layout.gold)
    before = scan_fact(spark, layout.gold).checkpoint()
    dates_before = scan_dimension(spark, layout.gold, "dim_date").checkpoint()
    second = g.incremental_gold(spark, silver, layout.gold)
    third = g.incremental_gold(spark, silver, layout.gold)
    after = scan_fact(spark, layout.gold)
    assert first > 0 and second > 0 and third == 0
    assert before.exceptAll(after).count() == 0
    assert dates_before.exceptAll(scan_dimension(spark, layout.gold, "dim_date")).count() == 0
    assert after.count() == silver.count()
    assert scan_dimension(spark, layout.gold, "dim_time").count() <= 24


def test_month_loads_in_any_order_and_reload(spark, small_dir):
    layout = fresh_layout(spark, "test-months")
    land_monthly_files(raw_trips(spark, small_dir), layout.bronze)
    order = [(2024, 9), (2024, 8), (2024, 9)]
    sc.reload_periods(spark, layout.bronze, layout.silver, layout.gold, order)
    fact = scan_fact(spark, layout.gold)
    silver = silver_of(spark, small_dir, with_period=True)
    want = sc.in_periods(silver, [(2024, 8), (2024, 9)])
    cols = [c for c in FACT_COLUMNS if not c.endswith("_id") or c.endswith("location_id")]
    assert fact.count() == want.count()
    assert fact.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert fact.select("trip_id").distinct().count() == fact.count()


def test_resume_after_stop_matches_uninterrupted(spark, small_dir):
    silver = silver_of(spark, small_dir)
    resumed, clean = fresh_layout(spark, "test-resumed"), fresh_layout(spark, "test-clean")
    sc.interrupted_then_resumed(spark, silver, resumed.gold)
    g.gold_full_load(spark, silver, clean.gold)
    assert all(r["ids_match"] for r in sc.compare_stars(spark, resumed.gold, clean.gold).collect())


def test_upsert_is_idempotent_and_touches_only_fixed_dates(spark, small_dir):
    layout = fresh_layout(spark, "test-upsert")
    g.gold_full_load(spark, silver_of(spark, small_dir), layout.gold)
    before = scan_fact(spark, layout.gold).checkpoint()
    changed = g.upsert_fact(spark, raw_fixes(spark, small_dir), layout.gold)
    once = scan_fact(spark, layout.gold).checkpoint()
    again = g.upsert_fact(spark, raw_fixes(spark, small_dir), layout.gold)
    twice = scan_fact(spark, layout.gold)
    assert changed > 0 and again == 0
    assert once.exceptAll(twice).count() == 0 and twice.count() == before.count()
    diff_dates = before.exceptAll(once).select("pickup_date").distinct().count()
    assert diff_dates <= changed


def test_reconciliation_shows_rows_an_incremental_load_skipped(spark, small_dir):
    from tripstar.plans.reports import load_reconciliation

    layout = fresh_layout(spark, "test-reconcile")
    silver = silver_of(spark, small_dir, with_period=True)
    g.incremental_gold(spark, sc.in_periods(silver, [(2024, 9)]), layout.gold)
    g.incremental_gold(spark, sc.in_periods(silver, [(2024, 8), (2024, 9)]), layout.gold)
    report = {
        (r["year"], r["month"]): r
        for r in load_reconciliation(sc.in_periods(silver, [(2024, 8), (2024, 9)]), scan_fact(spark, layout.gold)).collect()
    }
    assert report[(2024, 9)]["missing_rows"] == 0
    assert report[(2024, 8)]["missing_rows"] == report[(2024, 8)]["silver_rows"] > 0


def test_registration_discovers_partitions_of_later_loads(spark, small_dir):
    from tripstar.sources.catalog import register_tables

    layout = fresh_layout(spark, "test-catalog")
    raw = raw_trips(spark, small_dir)
    first = raw.where(F.col("source_file") == "yellow_tripdata_2024-07.parquet")
    land_monthly_files(first, layout.bronze)
    register_tables(spark, "test_catalog", {"bronze": layout.bronze}, f"{layout.root}/warehouse")
    assert spark.table("test_catalog.bronze").count() == first.count()
    second = raw.where(F.col("source_file") == "yellow_tripdata_2024-08.parquet")
    land_monthly_files(second, layout.bronze)
    register_tables(spark, "test_catalog", {"bronze": layout.bronze}, f"{layout.root}/warehouse")
    assert spark.table("test_catalog.bronze").count() == first.count() + second.count()
    months = {r[0] for r in spark.sql("SHOW PARTITIONS test_catalog.bronze").collect()}
    assert months == {"year=2024/month=07", "year=2024/month=08"}


def test_zone_flag_turning_true_rewrites_its_single_row(spark):
    import datetime as dt

    from tripstar.schemas import SILVER_STORED_SCHEMA

    # Made-up silver trips: zone 40 first pays an airport fee in the second month.
    def trip(day, zone, fee, month):
        t = dt.datetime(2024, month, day, 9, 0)
        values = dict(
            pickup_datetime=t, dropoff_datetime=t + dt.timedelta(minutes=10), passenger_count=1, trip_distance=1.0,
            rate_code="standard_rate", pickup_location_id=zone, dropoff_location_id=7, payment_type="credit_card",
            fare_amount=10.0, extra=0.0, mta_tax=0.5, tip_amount=1.0, tolls_amount=0.0, improvement_surcharge=1.0,
            total_amount=12.5, congestion_surcharge=0.0, airport_fee=fee, cbd_congestion_fee=None,
            trip_duration_minutes=10.0, pickup_hour=9, pickup_date=t.date(), year="2024", month=f"{month:02d}",
        )
        return tuple(values[c] for c in SILVER_STORED_SCHEMA.fieldNames())

    silver = spark.createDataFrame(
        [trip(3, 40, 0.0, 7), trip(4, 41, None, 7), trip(5, 40, 1.75, 8), trip(6, 42, 0.0, 8)], SILVER_STORED_SCHEMA
    )
    layout = fresh_layout(spark, "test-flag")
    g.incremental_gold(spark, silver.where("month = '07'"), layout.gold)
    before = {r[0]: r[1] for r in scan_dimension(spark, layout.gold, "dim_location").collect()}
    g.incremental_gold(spark, silver, layout.gold)
    rows = scan_dimension(spark, layout.gold, "dim_location").collect()
    after = {r[0]: r[1] for r in rows}
    assert before == {40: False, 41: False, 7: False}
    assert len(rows) == len(after) == 4
    assert after == {40: True, 41: False, 42: False, 7: True}
