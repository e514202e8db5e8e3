"""Schemas and column orders of every layer."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(pairs) -> StructType:
    return StructType([StructField(n, t, True) for n, t in pairs])


# Raw monthly trip files as they are published.
TRIP_RECORD_SCHEMA = _schema(
    [
        ("VendorID", LongType()),
        ("tpep_pickup_datetime", TimestampNTZType()),
        ("tpep_dropoff_datetime", TimestampNTZType()),
        ("passenger_count", DoubleType()),
        ("trip_distance", DoubleType()),
        ("RatecodeID", DoubleType()),
        ("store_and_fwd_flag", StringType()),
        ("PULocationID", LongType()),
        ("DOLocationID", LongType()),
        ("payment_type", LongType()),
        ("fare_amount", DoubleType()),
        ("extra", DoubleType()),
        ("mta_tax", DoubleType()),
        ("tip_amount", DoubleType()),
        ("tolls_amount", DoubleType()),
        ("improvement_surcharge", DoubleType()),
        ("total_amount", DoubleType()),
        ("congestion_surcharge", DoubleType()),
        ("Airport_fee", DoubleType()),
        ("cbd_congestion_fee", DoubleType()),
        ("source_file", StringType()),
    ]
)
RAW_COLUMNS = TRIP_RECORD_SCHEMA.fieldNames()
RAW_MEASURE_COLUMNS = [f.name for f in TRIP_RECORD_SCHEMA.fields if f.name != "source_file"]

# Bronze adds the file's period as partition strings.
PERIOD_COLUMNS = ["year", "month"]
BRONZE_SCHEMA = StructType(
    TRIP_RECORD_SCHEMA.fields
    + [StructField("year", StringType(), True), StructField("month", StringType(), True)]
)

# Typed silver columns, in silver order, with their types.
TYPED_COLUMNS = [
    ("pickup_datetime", TimestampNTZType()),
    ("dropoff_datetime", TimestampNTZType()),
    ("passenger_count", IntegerType()),
    ("trip_distance", DoubleType()),
    ("rate_code", DoubleType()),
    ("pickup_location_id", IntegerType()),
    ("dropoff_location_id", IntegerType()),
    ("payment_type", IntegerType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()),
    ("airport_fee", DoubleType()),
    ("cbd_congestion_fee", DoubleType()),
]
TYPED_NAMES = [n for n, _ in TYPED_COLUMNS]
INTEGER_CODE_COLUMNS = ["passenger_count", "pickup_location_id", "dropoff_location_id", "payment_type"]
KEY_COLUMNS = ["pickup_location_id", "dropoff_location_id", "trip_distance", "pickup_datetime", "dropoff_datetime"]

DERIVED_COLUMNS = ["trip_duration_minutes", "pickup_hour", "pickup_date"]
SILVER_COLUMNS = TYPED_NAMES + DERIVED_COLUMNS
SILVER_SCHEMA = _schema(
    [(n, StringType() if n in ("rate_code", "payment_type") else t) for n, t in TYPED_COLUMNS]
    + [
        ("trip_duration_minutes", DoubleType()),
        ("pickup_hour", IntegerType()),
        ("pickup_date", DateType()),
    ]
)
SILVER_STORED_SCHEMA = StructType(
    SILVER_SCHEMA.fields
    + [StructField("year", StringType(), True), StructField("month", StringType(), True)]
)

DIM_DATE_SCHEMA = _schema(
    [
        ("pickup_date", DateType()),
        ("year", IntegerType()),
        ("month", IntegerType()),
        ("day", IntegerType()),
        ("day_of_week", IntegerType()),
        ("quarter", IntegerType()),
        ("date_id", LongType()),
    ]
)
DIM_TIME_SCHEMA = _schema([("pickup_hour", IntegerType()), ("time_id", LongType())])
DIM_LOCATION_SCHEMA = _schema([("location_id", IntegerType()), ("is_airport", BooleanType())])
DIM_RATE_CODE_SCHEMA = _schema([("rate_code", StringType()), ("rate_code_id", LongType())])
DIM_PAYMENT_TYPE_SCHEMA = _schema(
    [("payment_type", StringType()), ("is_cancellation", BooleanType()), ("payment_type_id", LongType())]
)

FACT_SCHEMA = _schema(
    [
        ("trip_id", LongType()),
        ("date_id", LongType()),
        ("time_id", LongType()),
        ("pickup_location_id", IntegerType()),
        ("dropoff_location_id", IntegerType()),
        ("rate_code_id", LongType()),
        ("payment_type_id", LongType()),
        ("passenger_count", IntegerType()),
        ("trip_distance", DoubleType()),
        ("trip_duration_minutes", DoubleType()),
        ("fare_amount", DoubleType()),
        ("extra", DoubleType()),
        ("mta_tax", DoubleType()),
        ("tip_amount", DoubleType()),
        ("tolls_amount", DoubleType()),
        ("improvement_surcharge", DoubleType()),
        ("total_amount", DoubleType()),
        ("congestion_surcharge", DoubleType()),
        ("airport_fee", DoubleType()),
        ("pickup_date", DateType()),
    ]
)
FACT_COLUMNS = FACT_SCHEMA.fieldNames()
# The fact is stored under pickup_month=YYYY-MM/pickup_date=YYYY-MM-DD so a
# whole month can be replaced in one overwrite.
FACT_STORED_SCHEMA = StructType(FACT_SCHEMA.fields + [StructField("pickup_month", StringType(), True)])

DIMENSION_SCHEMAS = {
    "dim_date": DIM_DATE_SCHEMA,
    "dim_time": DIM_TIME_SCHEMA,
    "dim_location": DIM_LOCATION_SCHEMA,
    "dim_rate_code": DIM_RATE_CODE_SCHEMA,
    "dim_payment_type": DIM_PAYMENT_TYPE_SCHEMA,
}
GOLD_TABLES = list(DIMENSION_SCHEMAS) + ["fact_trips"]

# Silver as stored when the text export's periods sit beside the typed ones.
TEXT_EXTRA_COLUMNS = ["ehail_fee"]
SILVER_WITH_TEXT_STORED_SCHEMA = StructType(
    SILVER_STORED_SCHEMA.fields + [StructField("ehail_fee", StringType(), True)]
)
SILVER_WITH_TEXT_COLUMNS = TYPED_NAMES + TEXT_EXTRA_COLUMNS + DERIVED_COLUMNS
