"""Running aggregates over raw trip files read as a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.periods import period_month_text, period_year_text
from tripstar.functions.timeparts import whole_seconds
from tripstar.schemas import TRIP_RECORD_SCHEMA

# How far behind the newest pickup a late row may be and still count.
LATENESS = "40 days"


def read_trip_stream(spark: SparkSession, landing_glob: str, files_per_batch: int | None = None) -> DataFrame:
    """Trip files as they land, with the published schema fixed up front.

    A batch takes all files that wait, unless ``files_per_batch`` limits it. So the
    number of batches follows the runs, not the files that a large month is split
    into, and no file of a run is late against another."""
    reader = spark.readStream.schema(TRIP_RECORD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_glob)


def wall_clock_instant(ts: Column) -> Column:
    """A zone-free wall-clock time placed on the epoch timeline as if it
    were UTC, so watermarks (which need an instant) and hour windows work
    the same whatever the session time zone."""
    return F.timestamp_seconds(whole_seconds(ts))


def instant_wall_clock(ts: Column) -> Column:
    """The reverse of ``wall_clock_instant``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(ts))


def hourly_trip_counts(trips: DataFrame, since: str, until: str) -> DataFrame:
    """Trips and revenue per one-hour pickup window, with a watermark so
    state for hours far behind the newest pickup is dropped. Pickups before
    ``since`` or from ``until`` on are ignored and never move event time."""
    ts = F.col("tpep_pickup_datetime")
    in_range = trips.where(ts.isNotNull() & (ts >= F.lit(since).cast("timestamp_ntz")) & (ts < F.lit(until).cast("timestamp_ntz")))
    return (
        in_range.withColumn("event_time", wall_clock_instant(ts))
        .withWatermark("event_time", LATENESS)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
        .select(
            instant_wall_clock(F.col("window.start")).alias("window_start"),
            instant_wall_clock(F.col("window.end")).alias("window_end"),
            "trips",
            "revenue",
        )
    )


def zone_revenue(trips: DataFrame) -> DataFrame:
    """Running trips, fare and revenue per pickup zone (state: one row per
    zone)."""
    fare = F.col("fare_amount")
    return (
        trips.where(F.col("PULocationID").isNotNull())
        .groupBy(F.col("PULocationID").alias("pickup_location_id"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum(F.when(~F.isnan(fare), fare)).alias("fare_total"),
            F.sum("total_amount").alias("revenue"),
        )
    )


def _missing(c: Column, is_double: bool) -> Column:
    return c.isNull() | F.isnan(c) if is_double else c.isNull()


def quality_counts(trips: DataFrame) -> DataFrame:
    """Per file: rows, rows failing the basic typing tests, and rows that
    pass them but were picked up outside the file's month."""
    c = F.col
    bad = (
        _missing(c("tpep_pickup_datetime"), False)
        | _missing(c("tpep_dropoff_datetime"), False)
        | _missing(c("PULocationID"), False)
        | _missing(c("DOLocationID"), False)
        | _missing(c("trip_distance"), True)
        | ~F.coalesce(c("tpep_pickup_datetime") < c("tpep_dropoff_datetime"), F.lit(False))
    )
    name = c("source_file")
    in_month = (F.year("tpep_pickup_datetime") == period_year_text(name).cast("int")) & (
        F.month("tpep_pickup_datetime") == period_month_text(name).cast("int")
    )
    out_of_period = ~bad & ~F.coalesce(in_month, F.lit(False))
    return trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(bad, 1).otherwise(0)).cast("long").alias("bad_basic"),
        F.sum(F.when(out_of_period, 1).otherwise(0)).cast("long").alias("out_of_period"),
    )


HOURLY_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, trips bigint, revenue double"
ZONE_SCHEMA = "pickup_location_id bigint, trips bigint, fare_total double, revenue double"
QUALITY_SCHEMA = "source_file string, rows bigint, bad_basic bigint, out_of_period bigint"
