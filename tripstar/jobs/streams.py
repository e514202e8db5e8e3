"""Streaming jobs over trip files that arrive in two waves.

The raw trip table is written to a landing area as month files; the first half
lands, the stream runs and stops, the rest lands, and the stream restarts from
its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstar.jobs.lakehouse import fresh_layout, raw_trips
from tripstar.sources.tables import scan_fact
from tripstar.streaming import aggregates as agg
from tripstar.streaming.ingest import ingest_on_arrival as ingest
from tripstar.streaming.sinks import latest_per_key, run_until_caught_up

# Pickups outside this range (years like 2002 or 2089) are meter errors.
EVENT_TIME_RANGE = ("2024-06-01 00:00:00", "2025-08-01 00:00:00")


def land_in_two_waves(spark: SparkSession, data_dir: str, landing: str, run: Callable[[], None]) -> None:
    """Write each half of the month files in one pass, then call ``run``."""
    raw = raw_trips(spark, data_dir).withColumn("file", F.col("source_file"))
    names = sorted(r[0] for r in raw.select("file").distinct().collect())
    half = len(names) // 2
    for wave, part in enumerate((names[:half], names[half:])):
        raw.where(F.col("file").isin(part)).write.partitionBy("file").parquet(f"{landing}/wave-{wave}")
        run()


def _aggregate_job(spark: SparkSession, data_dir: str, label: str, build, schema: str, keys: list[str]) -> DataFrame:
    layout = fresh_layout(spark, label)
    landing, sink, checkpoint = f"{layout.root}/landing", f"{layout.root}/sink", f"{layout.root}/checkpoint"

    def run() -> None:
        run_until_caught_up(build(agg.read_trip_stream(spark, f"{landing}/*/*")), sink, checkpoint)

    land_in_two_waves(spark, data_dir, landing, run)
    return latest_per_key(spark, sink, StructType.fromDDL(schema), keys)


def stream_hourly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup hour, updated as files arrive."""
    counts = lambda trips: agg.hourly_trip_counts(trips, *EVENT_TIME_RANGE)
    return _aggregate_job(spark, data_dir, "stream-hourly", counts, agg.HOURLY_SCHEMA, ["window_start"])


def stream_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running trips, fare and revenue per pickup zone."""
    return _aggregate_job(spark, data_dir, "stream-zones", agg.zone_revenue, agg.ZONE_SCHEMA, ["pickup_location_id"])


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, unreadable rows and misfiled rows per arriving file."""
    return _aggregate_job(spark, data_dir, "stream-quality", agg.quality_counts, agg.QUALITY_SCHEMA, ["source_file"])


def ingest_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after both waves went through bronze, silver and the star."""
    layout = fresh_layout(spark, "ingest")
    landing, checkpoint = f"{layout.root}/landing", f"{layout.root}/checkpoint"
    land_in_two_waves(spark, data_dir, landing, lambda: ingest(spark, landing, layout.bronze, layout.silver, layout.gold, checkpoint))
    return scan_fact(spark, layout.gold)
