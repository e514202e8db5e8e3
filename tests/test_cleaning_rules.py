"""Boundary cases of every silver rule on hand-built rows.

Each case starts from a valid trip and changes one field. Every zone also
gets enough ordinary trips that the fare bound never interferes, except in
the cases that test the bound itself.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tripstar.operators.clean import silver_rows
from tripstar.schemas import BRONZE_SCHEMA

# A made-up valid trip that each case below changes in one field.
BASE = {
    "VendorID": 2,
    "tpep_pickup_datetime": dt.datetime(2024, 11, 10, 12, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2024, 11, 10, 12, 20, 0),
    "passenger_count": 1.0,
    "trip_distance": 3.0,
    "RatecodeID": 1.0,
    "store_and_fwd_flag": "N",
    "PULocationID": 100,
    "DOLocationID": 101,
    "payment_type": 1,
    "fare_amount": 20.0,
    "extra": 1.0,
    "mta_tax": 0.5,
    "tip_amount": 3.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 25.5,
    "congestion_surcharge": 2.5,
    "Airport_fee": 0.0,
    "cbd_congestion_fee": None,
    "source_file": "yellow_tripdata_2024-11.parquet",
    "year": "2024",
    "month": "11",
}
T0 = BASE["tpep_pickup_datetime"]

# (case name, changed fields, kept?)
CASES = [
    ("valid", {}, True),
    ("dropoff_equal", {"tpep_dropoff_datetime": T0}, False),
    ("dropoff_earlier", {"tpep_dropoff_datetime": T0 - dt.timedelta(minutes=5)}, False),
    ("dropoff_missing", {"tpep_dropoff_datetime": None}, False),
    ("last_day_dropoff_next_month", {"tpep_pickup_datetime": dt.datetime(2024, 11, 30, 23, 50), "tpep_dropoff_datetime": dt.datetime(2024, 12, 1, 0, 5)}, True),
    ("pickup_other_month", {"tpep_pickup_datetime": dt.datetime(2024, 10, 31, 23, 50), "tpep_dropoff_datetime": dt.datetime(2024, 11, 1, 0, 10)}, False),
    ("zone_null", {"DOLocationID": None}, False),
    ("distance_null", {"trip_distance": None}, False),
    ("distance_nan", {"trip_distance": math.nan}, False),
    ("distance_zero", {"trip_distance": 0.0}, True),
    ("distance_100", {"trip_distance": 100.0}, True),
    ("distance_negative", {"trip_distance": -0.01}, False),
    ("distance_over", {"trip_distance": 100.01}, False),
    ("fare_zero", {"fare_amount": 0.0}, True),
    ("fare_negative", {"fare_amount": -0.01}, False),
    ("fare_null", {"fare_amount": None}, False),
    ("fare_nan", {"fare_amount": math.nan}, False),
    ("total_zero", {"total_amount": 0.0}, True),
    ("total_negative", {"total_amount": -0.01}, False),
    ("cash_negative_tip", {"payment_type": 2, "tip_amount": -1.0}, True),
    ("cash_null_tip", {"payment_type": 2, "tip_amount": None}, True),
    ("card_negative_tip", {"tip_amount": -1.0}, False),
    ("card_null_tip", {"tip_amount": None}, False),
    ("passengers_6", {"passenger_count": 6.0}, True),
    ("passengers_7", {"passenger_count": 7.0}, False),
    ("passengers_null", {"passenger_count": None}, False),
    ("passengers_0_no_charge", {"passenger_count": 0.0, "payment_type": 3}, True),
    ("passengers_0_card", {"passenger_count": 0.0}, False),
    ("payment_5", {"payment_type": 5}, True),
    ("payment_6", {"payment_type": 6}, True),
    ("payment_0", {"payment_type": 0}, False),
    ("payment_dispute", {"payment_type": 4}, False),
    ("payment_7", {"payment_type": 7}, False),
    ("rate_6", {"RatecodeID": 6.0}, True),
    ("rate_99", {"RatecodeID": 99.0}, False),
    ("rate_fraction", {"RatecodeID": 1.5}, False),
    ("rate_null", {"RatecodeID": None}, False),
    ("duration_60s", {"tpep_dropoff_datetime": T0 + dt.timedelta(seconds=60)}, True),
    ("duration_59s", {"tpep_dropoff_datetime": T0 + dt.timedelta(seconds=59)}, False),
    ("duration_14400s", {"tpep_dropoff_datetime": T0 + dt.timedelta(seconds=14400)}, True),
    ("duration_14401s", {"tpep_dropoff_datetime": T0 + dt.timedelta(seconds=14401)}, False),
    ("whole_second_parts", {"tpep_pickup_datetime": T0 + dt.timedelta(microseconds=900000), "tpep_dropoff_datetime": T0 + dt.timedelta(seconds=60, microseconds=100000)}, True),
]


def _row(fields):
    return tuple(fields.get(c) for c in BRONZE_SCHEMA.fieldNames())


def _case_rows():
    rows = []
    for i, (name, change, _) in enumerate(CASES):
        fields = dict(BASE, **change)
        # The case's zone id marks the case; an ordinary companion trip in the
        # same zone gives the zone a fare deviation.
        fields["PULocationID"] = 1000 + i if fields["PULocationID"] is not None else None
        fields["store_and_fwd_flag"] = name
        rows.append(_row(fields))
        rows.append(_row(dict(BASE, PULocationID=1000 + i, fare_amount=21.0, store_and_fwd_flag="companion")))
    return rows


@pytest.fixture(scope="module")
def kept_cases(spark):
    bronze = spark.createDataFrame(_case_rows(), BRONZE_SCHEMA)
    # The case name travels in store_and_fwd_flag so a kept row can be traced;
    # silver drops that column, so it is joined back by zone and pickup time.
    silver = silver_rows(bronze).select("pickup_location_id", "pickup_datetime", "dropoff_datetime", "fare_amount")
    kept = {(r[0], r[1], r[2], r[3]) for r in silver.collect()}
    return kept


@pytest.mark.parametrize("index", range(len(CASES)), ids=[c[0] for c in CASES])
def test_rule_boundary(kept_cases, index):
    name, change, expected = CASES[index]
    fields = dict(BASE, **change)
    zone = 1000 + index
    fare = fields["fare_amount"]
    hit = any(
        k[0] == zone and k[1] == fields["tpep_pickup_datetime"] and (k[3] == fare or (k[3] is None and fare is None))
        for k in kept_cases
    )
    assert hit == expected, name


def _zone_rows(fares, zone=500):
    return [_row(dict(BASE, PULocationID=zone, fare_amount=f)) for f in fares]


def test_fare_bound_ten_versus_eleven_trips(spark):
    ten = _zone_rows([10.0] * 9 + [1000.0], zone=501)
    eleven = _zone_rows([10.0] * 10 + [1000.0], zone=502)
    silver = silver_rows(spark.createDataFrame(ten + eleven, BRONZE_SCHEMA))
    counts = {r[0]: r[1] for r in silver.groupBy("pickup_location_id").count().collect()}
    assert counts[501] == 10
    assert counts[502] == 10


def test_degenerate_zones(spark):
    constant = _zone_rows([7.1, 7.1, 7.1], zone=601)
    single = _zone_rows([12.0], zone=602)
    with_nan = _zone_rows([10.0, 11.0, math.nan], zone=603)
    silver = silver_rows(spark.createDataFrame(constant + single + with_nan, BRONZE_SCHEMA))
    counts = {r[0]: r[1] for r in silver.groupBy("pickup_location_id").count().collect()}
    assert counts.get(601) == 3
    assert 602 not in counts
    assert counts.get(603) == 2


def test_decoded_labels_and_derived_columns(spark):
    rows = [_row(dict(BASE, RatecodeID=2.0, payment_type=3)), _row(dict(BASE, fare_amount=21.0))]
    silver = silver_rows(spark.createDataFrame(rows, BRONZE_SCHEMA)).orderBy("fare_amount").collect()
    first = silver[0]
    assert first["rate_code"] == "jfk"
    assert first["payment_type"] == "no_charge"
    assert first["trip_duration_minutes"] == 20.0
    assert first["pickup_hour"] == 12
    assert first["pickup_date"] == dt.date(2024, 11, 10)
    assert silver[1]["rate_code"] == "standard_rate"


def test_result_does_not_depend_on_partitioning(spark, small_dir):
    from tripstar.jobs.lakehouse import raw_trips
    from tripstar.sources.bronze import with_file_period

    bronze = with_file_period(raw_trips(spark, small_dir))
    one = silver_rows(bronze.coalesce(1)).select(F.count(F.lit(1)), F.sum("total_amount")).collect()[0]
    many = silver_rows(bronze.repartition(13)).select(F.count(F.lit(1)), F.sum("total_amount")).collect()[0]
    assert one[0] == many[0]
    assert abs(one[1] - many[1]) < 1e-6


def test_single_rule_filters_agree_with_the_chain(spark, small_dir):
    """Applying the named filters one after another gives silver's rows."""
    from tripstar.jobs.lakehouse import raw_trips
    from tripstar.operators import clean as c
    from tripstar.sources.bronze import with_file_period

    bronze = with_file_period(raw_trips(spark, small_dir))
    typed = c.typed_trips(bronze)
    base = c.filter_period(c.drop_null_keys(c.filter_time_order(typed)))
    bounded = c.attach_fare_bounds(c.judge_trips(typed))
    stepwise = c.filter_duration(
        c.filter_rate_code(
            c.filter_payment_type(
                c.filter_passengers(c.filter_non_negative(c.filter_distance(c.filter_fare_outliers(bounded.where("ok_base")))))
            )
        )
    )
    assert base.count() == bounded.where("ok_base").count()
    assert stepwise.count() == silver_rows(bronze).count()
