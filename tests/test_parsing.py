"""Reading the all-text export: numbers, codes and times."""

import datetime as dt

from pyspark.sql import functions as F

from tripstar.functions.parsing import parse_decimal, parse_timestamp
from tripstar.operators.clean import cast_trip_columns, normalize_trip_columns


def test_decimal_text(spark):
    values = [" 1.00  ", "2", "-3.5", ".5", "1.", "", "NaN", "n/a", "1e3", "abc", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_decimal(F.col("t"))).collect()]
    assert got == [1.0, 2.0, -3.5, 0.5, 1.0, None, None, None, None, None, None]


def test_timestamp_text(spark):
    values = [
        "2024-05-12 16:39:50",
        "2024-04-10T20:11:40.000000",
        " 2024-04-10 20:11:40 ",
        "05/12/2024 16:39",
        "2024-02-30 10:00:00",
        "",
        None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("t"))).collect()]
    assert got[:3] == [dt.datetime(2024, 5, 12, 16, 39, 50), dt.datetime(2024, 4, 10, 20, 11, 40), dt.datetime(2024, 4, 10, 20, 11, 40)]
    assert got[3:] == [None, None, None, None]


def test_codes_and_drifted_names(spark):
    # Made-up text rows with drifted column-name case, as the old export has.
    rows = [("1.0", "2", " 161 ", "6.0", "5.5", "1.0")]
    df = spark.createDataFrame(rows, "RATECODEID string, payment_type string, pulocationid string, passenger_count string, fare_amount string, VENDORID string")
    typed = cast_trip_columns(normalize_trip_columns(df)).collect()[0]
    assert typed["rate_code"] == 1.0
    assert typed["payment_type"] == 2
    assert typed["pickup_location_id"] == 161
    assert typed["passenger_count"] == 6
    assert typed["fare_amount"] == 5.5
    assert typed["cbd_congestion_fee"] is None
    assert "VendorID" not in typed.asDict()
