"""The five dimensions of the star, built from silver rows, and their merge
into stored dimensions."""

from __future__ import annotations

from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstar.functions.codes import is_cancellation
from tripstar.functions.timeparts import calendar_parts
from tripstar.schemas import DIMENSION_SCHEMAS

# Natural key and surrogate key of each keyed dimension.
DIMENSION_KEYS = {
    "dim_date": ("pickup_date", "date_id"),
    "dim_time": ("pickup_hour", "time_id"),
    "dim_rate_code": ("rate_code", "rate_code_id"),
    "dim_payment_type": ("payment_type", "payment_type_id"),
    "dim_location": ("location_id", None),
}


def zone_airport_flags(silver: DataFrame) -> DataFrame:
    """Per zone, whether its pickups and its dropoffs ever paid an airport fee.

    pickup_flag / dropoff_flag: the largest fee of rows at that end is > 0,
    NULL when there are no such rows or only NULL fees. is_airport ORs the
    two and reads NULL as false; pickup_only is the pickup flag alone.
    One scan: each trip contributes its two ends, and the grouped max is
    partially aggregated before the shuffle.
    """
    ends = silver.select(
        F.explode(
            F.array(
                F.struct(F.col("pickup_location_id").alias("zone"), F.lit(True).alias("is_pickup")),
                F.struct(F.col("dropoff_location_id").alias("zone"), F.lit(False).alias("is_pickup")),
            )
        ).alias("end"),
        "airport_fee",
    ).select(F.col("end.zone").alias("location_id"), F.col("end.is_pickup").alias("is_pickup"), "airport_fee")
    fee = F.col("airport_fee")
    flags = ends.groupBy("location_id").agg(
        F.max(F.when(F.col("is_pickup"), fee)).alias("max_pickup_fee"),
        F.max(F.when(~F.col("is_pickup"), fee)).alias("max_dropoff_fee"),
    )
    pickup_flag = F.col("max_pickup_fee") > 0
    dropoff_flag = F.col("max_dropoff_fee") > 0
    return flags.select(
        "location_id",
        pickup_flag.alias("pickup_flag"),
        dropoff_flag.alias("dropoff_flag"),
        (F.coalesce(pickup_flag, F.lit(False)) | F.coalesce(dropoff_flag, F.lit(False))).alias("is_airport"),
        F.coalesce(pickup_flag, F.lit(False)).alias("pickup_only"),
    )


class Members(NamedTuple):
    """Dimension members: natural keys with their surrogate ids, and zones with
    their airport flags. There is one for each day, hour, label or zone, however
    many trips there are."""

    ids: dict[str, dict]
    zones: dict[int, bool]


def observed_members(silver: DataFrame) -> Members:
    """All members of the rows, not numbered yet, in one pass over them. Every
    task keeps one value of each, so a busy zone costs no more than others."""
    paid = F.coalesce(F.col("airport_fee") > 0, F.lit(False))
    keys = {name: key for name, (key, id_col) in DIMENSION_KEYS.items() if id_col}
    ends = [F.collect_set(F.struct(zone, paid)).alias(zone) for zone in ("pickup_location_id", "dropoff_location_id")]
    found = silver.agg(*(F.collect_set(key).alias(name) for name, key in keys.items()), *ends).first()
    zones: dict[int, bool] = {}
    for zone, flag in [*found["pickup_location_id"], *found["dropoff_location_id"]]:
        zones[zone] = zones.get(zone, False) or flag
    return Members({name: dict.fromkeys(sorted(found[name])) for name in keys}, zones)


def stored_members(dims: dict[str, DataFrame]) -> Members:
    """The members of stored dimensions, read in one job."""
    def slim(name: str) -> DataFrame:
        key, id_col = DIMENSION_KEYS[name]
        of = {"pickup_date": "date", "pickup_hour": "int", "location_id": "int"}
        columns = {kind: F.col(key) if of.get(key, "string") == kind else F.lit(None).cast(kind) for kind in ("date", "int", "string")}
        flag = F.lit(None).cast("boolean") if id_col else F.col("is_airport")
        number = F.col(id_col) if id_col else F.lit(None).cast("long")
        return dims[name].select(F.lit(name).alias("name"), F.struct(*(c.alias(k) for k, c in columns.items())).alias("key"), number.alias("id"), flag.alias("flag"))

    members = Members({name: {} for name, (_, id_col) in DIMENSION_KEYS.items() if id_col}, {})
    for name, key, number, flag in reduce(DataFrame.union, map(slim, DIMENSION_KEYS)).collect():
        value = next(v for v in key if v is not None)
        if name in members.ids:
            members.ids[name][value] = number
        else:
            members.zones[value] = flag
    return members


def new_members(spark: SparkSession, name: str, stored: dict, observed: dict) -> DataFrame | None:
    """Members whose natural key is not stored yet, numbered above the stored
    maximum in natural-key order; None if there are none. Stored ids never change
    and no natural key is stored twice."""
    key, id_col = DIMENSION_KEYS[name]
    fresh = sorted(set(observed) - set(stored))
    if not fresh:
        return None
    schema = DIMENSION_SCHEMAS[name]
    rows = list(zip(fresh, count(max(stored.values(), default=0) + 1)))
    members = spark.createDataFrame(rows, StructType([schema[key], schema[id_col]]))
    if name == "dim_date":
        members = members.withColumns(calendar_parts(F.col(key)))
    if name == "dim_payment_type":
        members = members.withColumn("is_cancellation", is_cancellation(F.col(key)))
    return members.select(*schema.names).coalesce(1)
