"""Stored summaries of the trip fact that follow its changes."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.schemas import FACT_STORED_SCHEMA
from tripstar.sources.deliveries import FILE_LISTING
from tripstar.sources.tables import scan_or_empty, table_exists

ZONE_DAY_SCHEMA = (
    "pickup_location_id int, trips bigint, revenue double, fares double, tips double, fact_version bigint, pickup_date date"
)


def fact_versions(spark: SparkSession, gold_path: str) -> dict[datetime.date, int]:
    """A number for each stored pickup date that changes whenever its fact files
    do, from the files' names, sizes and times."""
    if not table_exists(spark, f"{gold_path}/fact_trips"):
        return {}
    files = spark.read.format("binaryFile").schema(FILE_LISTING).option("recursiveFileLookup", "true").load(f"{gold_path}/fact_trips")
    day = F.regexp_extract("path", "pickup_date=([0-9-]+)/", 1)
    version = F.bit_xor(F.xxhash64("path", "modificationTime", "length"))
    return {datetime.date.fromisoformat(d): v for d, v in files.where(day != "").groupBy(day).agg(version).collect()}


def zone_days(fact: DataFrame) -> DataFrame:
    """Trips and money per pickup date and zone."""
    return fact.groupBy("pickup_date", "pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("fare_amount").alias("fares"),
        F.sum("tip_amount").alias("tips"),
    )


def refresh_zone_days(spark: SparkSession, gold_path: str, summary_path: str) -> list[datetime.date]:
    """Bring the stored summary up to date and return the dates rewritten.

    Only dates whose fact files changed since their last refresh are computed.
    Dates that left the fact are emptied. Without a change nothing is written.
    """
    stored = scan_or_empty(spark, summary_path, spark.createDataFrame([], ZONE_DAY_SCHEMA).schema)
    known = {d: v for d, v in stored.select("pickup_date", "fact_version").distinct().collect()}
    versions = fact_versions(spark, gold_path)
    touched = {d: v for d, v in versions.items() if known.get(d) != v}
    if touched:
        months = sorted({f"{d:%Y-%m}" for d in touched})
        fact = scan_or_empty(spark, f"{gold_path}/fact_trips", FACT_STORED_SCHEMA)
        changed = fact.where(F.col("pickup_month").isin(months) & F.col("pickup_date").isin(list(touched)))
        # One row for each touched date.
        dates = F.broadcast(spark.createDataFrame(list(touched.items()), "pickup_date date, fact_version bigint"))
        rows = zone_days(changed).join(dates, "pickup_date").repartition("pickup_date")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("pickup_date").parquet(summary_path)
    gone = sorted(known.keys() - versions.keys())
    for day in gone:
        stored.drop("pickup_date").limit(0).write.mode("overwrite").parquet(f"{summary_path}/pickup_date={day}")
    return sorted([*touched, *gone])


def scan_zone_days(spark: SparkSession, summary_path: str) -> DataFrame:
    stored = spark.read.schema(ZONE_DAY_SCHEMA).parquet(summary_path)
    return stored.select("pickup_date", "pickup_location_id", "trips", "revenue", "fares", "tips")
