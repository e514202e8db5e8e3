"""Laws of the loaded star: row counts, key resolution, uniqueness, density."""

from pyspark.sql import functions as F

from tripstar.jobs.lakehouse import silver_of, star_of
from tripstar.operators.dimensions import DIMENSION_KEYS


def test_fact_rows_equal_silver_rows(spark, small_dir):
    star = star_of(spark, small_dir)
    assert star["fact_trips"].count() == silver_of(spark, small_dir).count()


def test_every_key_resolves(spark, small_dir):
    star = star_of(spark, small_dir)
    fact = star["fact_trips"]
    for name in ("dim_date", "dim_time", "dim_rate_code", "dim_payment_type"):
        _, id_col = DIMENSION_KEYS[name]
        assert fact.join(star[name], id_col, "left_anti").count() == 0, name
    zones = star["dim_location"].select("location_id")
    for col in ("pickup_location_id", "dropoff_location_id"):
        assert fact.join(zones, fact[col] == zones.location_id, "left_anti").count() == 0


def test_natural_keys_unique_and_ids_dense(spark, small_dir):
    star = star_of(spark, small_dir)
    for name, (key, id_col) in DIMENSION_KEYS.items():
        dim = star[name]
        n = dim.count()
        assert dim.select(key).distinct().count() == n, name
        if id_col:
            stats = dim.agg(F.min(id_col), F.max(id_col), F.countDistinct(id_col)).collect()[0]
            assert tuple(stats) == (1, n, n), name
    ids = star["fact_trips"].agg(F.min("trip_id"), F.max("trip_id"), F.countDistinct("trip_id")).collect()[0]
    n = star["fact_trips"].count()
    assert tuple(ids) == (1, n, n)
