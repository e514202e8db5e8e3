"""Reports on small tables whose results are worked out by hand.

All trips here are made up for the tests.
"""

from pyspark.sql import functions as F
from tripstar.plans import gold as g
from tripstar.plans.analytics import zone_revenue_rank_by_month
from tripstar.plans.reports import fare_bound_sensitivity, fare_outliers, reports_as_of
from tripstar.jobs.lakehouse import fresh_layout, raw_fixes, silver_of
from tripstar.sources.bronze import land_monthly_files, scan_bronze
from tripstar.sources.catalog import register_tables

from tests.test_arrivals import NAME, trips


def bronze(spark, label, fares):
    layout = fresh_layout(spark, label)
    land_monthly_files(trips(spark, fares).withColumn("source_file", F.lit(NAME)), layout.bronze)
    return layout, scan_bronze(spark, layout.bronze)


def test_equal_fares_are_no_outliers(spark):
    _, rows = bronze(spark, "test-equal-fares", [7.1, 7.1, 7.1])
    assert fare_outliers(rows).count() == 0
    assert {r["outliers"] for r in fare_bound_sensitivity(rows).collect()} == {0}


def test_one_fare_far_above_the_rest_is_an_outlier(spark):
    _, rows = bronze(spark, "test-outlier", [10.0] * 20 + [500.0])
    assert [r["fare_amount"] for r in fare_outliers(rows).collect()] == [500.0]


def test_equal_revenue_in_cents_shares_a_rank(spark):
    silver = spark.createDataFrame(
        [("2024-09-01", 1, 0.1), ("2024-09-01", 1, 0.2), ("2024-09-01", 2, 0.3)], "d string, pickup_location_id int, total_amount double"
    ).select(F.to_date("d").alias("pickup_date"), "pickup_location_id", "total_amount")
    assert {r["revenue_rank"] for r in zone_revenue_rank_by_month(silver).collect()} == {1}


def test_registering_another_location_shows_its_rows(spark):
    first, _ = bronze(spark, "test-location-1", [10, 11, 12])
    second, _ = bronze(spark, "test-location-2", [10, 11])
    for layout, rows in ((first, 3), (second, 2)):
        register_tables(spark, "test_moves", {"bronze": layout.bronze}, f"{first.root}/warehouse")
        assert spark.table("test_moves.bronze").count() == rows


def test_fixes_leave_the_files_of_other_dates_alone(spark, small_dir):
    layout = fresh_layout(spark, "test-fix-files")
    g.gold_full_load(spark, silver_of(spark, small_dir), layout.gold)

    def files():
        found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{layout.gold}/fact_trips")
        pairs = found.select(F.regexp_extract("path", "pickup_date=([0-9-]+)", 1), "path").collect()
        return {d: {p for x, p in pairs if x == d} for d, _ in pairs}

    before, old = files(), g.scan_fact(spark, layout.gold).checkpoint()
    fixes = raw_fixes(spark, small_dir)
    assert g.upsert_fact(spark, fixes, layout.gold) > 0
    after, new = files(), g.scan_fact(spark, layout.gold)
    changed = {str(r[0]) for r in new.exceptAll(old).select("pickup_date").distinct().collect()}
    assert {d for d in before if before[d] != after[d]} == changed and len(changed) < len(before)
    rejected = spark.read.parquet(f"{layout.gold}/rejected_fixes")
    ids = {r[0] for r in old.select("trip_id").collect()}
    assert {r["fix_id"] for r in rejected.collect()} == {r["fix_id"] for r in fixes.collect() if r["trip_id"] not in ids}


def test_a_report_knows_only_what_came_before_it(spark):
    fact = spark.sql("SELECT id AS trip_id, date'2024-07-05' AS pickup_date, 10.0D AS total_amount FROM range(1, 4)")
    at = lambda day: f"timestamp_ntz'{day}'"
    arrivals = spark.sql(f"SELECT 1L AS arrival_id, 'landing/y_2024-07.parquet' AS file_key, {at('2024-08-01')} AS arrived_at, 1L AS size_bytes")
    fixes = spark.sql(f"""SELECT * FROM VALUES (1L, 1L, {at('2024-09-01')}, 12D), (1L, 1L, {at('2024-09-01')}, 12D), (2L, 1L, {at('2024-10-15')}, NULL),
        (3L, 2L, {at('2024-08-09')}, 7D), (4L, 2L, {at('2024-08-09')}, 8D), (5L, NULL, {at('2024-08-09')}, 99D), (6L, 77L, {at('2024-08-09')}, 99D)
        AS fixes(fix_id, trip_id, fixed_at, total_amount)""")
    got = reports_as_of(fact, fixes, arrivals, "2024-08-01", "2024-11-01").orderBy("report_date").collect()
    # The file arrived with the first report, too late for it; trip 1 goes from 10 to 12 and back.
    assert [(r["report_date"].month, r["trips"], r["corrected_trips"], r["revenue"]) for r in got] == [(9, 3, 1, 28.0), (10, 3, 2, 30.0), (11, 3, 1, 28.0)]
