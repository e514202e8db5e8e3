"""Trips that monthly cleaning rejects: kept for inspection, and those merely
filed with another month's file loaded after all."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripstar.operators.clean import (
    RULES,
    all_rules_pass,
    attach_fare_bounds,
    derive_and_decode,
    judge_trips,
    typed_trips,
    zone_fare_bounds,
)
from tripstar.operators.fact import fact_rows
from tripstar.operators.joins import release_lookups
from tripstar.plans.gold import load_dimensions
from tripstar.schemas import BRONZE_SCHEMA, RAW_COLUMNS, SILVER_COLUMNS, SILVER_STORED_SCHEMA
from tripstar.sources.bronze import month_folder, scan_bronze_month
from tripstar.sources.tables import (
    claim_trip_ids,
    highest_trip_id,
    is_finished,
    mark_finished,
    partition_values,
    scan_or_empty,
    write_fact,
)

QUARANTINE_SCHEMA = StructType([*BRONZE_SCHEMA.fields, StructField("reasons", StringType())])


def rejected_trips(bronze: DataFrame) -> DataFrame:
    """Every bronze row that does not reach silver, unchanged, with ``reasons``:
    the first cleaning stage it fails, or else all the rules it breaks."""
    whole = bronze.withColumn("raw_row", F.struct(*RAW_COLUMNS))
    judged = attach_fare_bounds(judge_trips(typed_trips(whole, keep=("raw_row",))))
    broken = F.concat_ws(",", *[F.when(~F.col(f"ok_{rule}"), F.lit(rule)) for rule in RULES])
    reasons = (
        F.when(~F.col("ok_time_order"), "time_order")
        .when(~F.col("ok_null_keys"), "null_keys")
        .when(~F.col("ok_period"), "period")
        .otherwise(broken)
    )
    return judged.where(~all_rules_pass()).select("raw_row.*", "year", "month", reasons.alias("reasons"))


def quarantine_all_months(bronze: DataFrame, path: str) -> None:
    """Write the rejected trips of all months, replacing the whole table."""
    writer = rejected_trips(bronze).write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("year", "month").parquet(path)
    release_lookups()


def quarantine_month(spark: SparkSession, bronze_path: str, path: str, year: str, month: str) -> None:
    """Replace one month's rejected trips, also when none is left."""
    rows = rejected_trips(scan_bronze_month(spark, bronze_path, year, month)).drop("year", "month")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(month_folder(path, year, month))
    release_lookups()


def scan_quarantine(spark: SparkSession, path: str) -> DataFrame:
    rows = scan_or_empty(spark, path, QUARANTINE_SCHEMA)
    return rows.select(*RAW_COLUMNS, "year", "month", "reasons")


def valid_strays(bronze: DataFrame, periods: list[tuple[int, int]]) -> DataFrame:
    """Silver rows of trips filed with another month's file than their pickup's.

    Only pickups in ``periods`` count. A stray is judged in its pickup's month,
    by the fare bounds of the trips filed there, which strays do not alter. Where
    all those trips have the same fare, that fare is the bound.
    """
    typed = typed_trips(bronze)
    bounds = zone_fare_bounds(judge_trips(typed))
    bound = F.when(F.col("stddev_fare") == 0, F.col("lowest_fare")).otherwise(F.col("upper_bound"))
    # Without a deviation, only the bound itself counts.
    bounds = bounds.withColumns({"upper_bound": bound, "stddev_fare": F.lit(None).cast("double")})
    pickup, filed = F.date_format("pickup_datetime", "yyyy-MM"), F.concat_ws("-", "year", "month")
    strays = typed.where((pickup != filed) & pickup.isin([f"{y:04d}-{m:02d}" for y, m in periods])).withColumns(
        {"year": F.date_format("pickup_datetime", "yyyy"), "month": F.date_format("pickup_datetime", "MM")}
    )
    judged = attach_fare_bounds(judge_trips(strays), bounds)
    return derive_and_decode(judged.where(all_rules_pass())).select(*SILVER_COLUMNS)


def recover_stray_trips(spark: SparkSession, bronze: DataFrame, periods: list[tuple[int, int]], gold_path: str) -> None:
    """Append the valid strays to the star, each once.

    ``recovered_trips`` beside the fact lists them by load, and is written before
    the fact. A load is marked as finished once its trips are in the fact, so a
    run that stops at any point is completed by the next one, whatever else was
    loaded in between, and a rerun appends nothing.
    """
    path = f"{gold_path}/recovered_trips"
    silver_fields = [f for f in SILVER_STORED_SCHEMA.fields if f.name in SILVER_COLUMNS]
    schema = StructType([*silver_fields, StructField("load", StringType())])
    fresh = valid_strays(bronze, periods).exceptAll(scan_or_empty(spark, path, schema).select(*SILVER_COLUMNS))
    fresh.withColumn("load", F.lit(uuid.uuid4().hex)).write.mode("append").partitionBy("load").parquet(path)
    release_lookups()

    for (load,) in partition_values(spark, path, ["load"]):
        if not is_finished(spark, gold_path, load):
            waiting = scan_or_empty(spark, path, schema).where(F.col("load") == load).select(*SILVER_COLUMNS)
            dims, last = load_dimensions(spark, waiting, gold_path), highest_trip_id(spark, gold_path)
            fact = fact_rows(spark, waiting, dims, last)
            claim_trip_ids(fact, gold_path, last, load)
            write_fact(fact, gold_path, "append")
        mark_finished(spark, gold_path, load)
