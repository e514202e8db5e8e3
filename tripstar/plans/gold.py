"""Loads of the star schema: full, incremental and by month."""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripstar.operators.dimensions import new_members, observed_members, stored_members
from tripstar.operators.fact import CORRECTABLE_COLUMNS, classify_fixes, corrected_trips, fact_rows, winning_fixes, with_fixes
from tripstar.plans.silver import silver_month
from tripstar.schemas import DIMENSION_SCHEMAS, FACT_COLUMNS, FACT_STORED_SCHEMA, GOLD_TABLES
from tripstar.sources.tables import (
    append_dimension,
    claim_trip_ids,
    highest_trip_id,
    replace_fact_month,
    scan_dimension,
    scan_fact,
    scan_or_empty,
    scan_silver,
    stored_fact_dates,
    write_fact,
)


def read_star(spark: SparkSession, gold_path: str) -> dict[str, DataFrame]:
    star = {name: scan_dimension(spark, gold_path, name) for name in DIMENSION_SCHEMAS}
    star["fact_trips"] = scan_fact(spark, gold_path)
    return star


def load_dimensions(spark: SparkSession, silver: DataFrame, gold_path: str) -> dict[str, DataFrame]:
    """Merge the members of ``silver`` into the stored dimensions.

    Only dimensions with new members are written; stored ids never change. The
    location table is rewritten when a stored zone's airport flag turns true.
    One pass over silver finds all members, of which there are few.
    """
    dims = {name: scan_dimension(spark, gold_path, name) for name in DIMENSION_SCHEMAS}
    stored, observed = stored_members(dims), observed_members(silver)
    for name, members in observed.ids.items():
        additions = new_members(spark, name, stored.ids[name], members)
        if additions is not None:
            append_dimension(additions, gold_path, name)
    zones = {zone: flag or stored.zones.get(zone, False) for zone, flag in observed.zones.items()}
    if turned := {z for z in zones if z in stored.zones and zones[z] != stored.zones[z]}:
        zones = stored.zones | zones
    if changed := sorted((z, f) for z, f in zones.items() if turned or z not in stored.zones):
        rows = spark.createDataFrame(changed, DIMENSION_SCHEMAS["dim_location"]).coalesce(1)
        rows.write.mode("overwrite" if turned else "append").parquet(f"{gold_path}/dim_location")
    return {name: scan_dimension(spark, gold_path, name) for name in DIMENSION_SCHEMAS}


def high_water_mark(spark: SparkSession, gold_path: str):
    """Latest loaded pickup date, or None for an empty or missing fact.

    Read from the fact's partition folder names, so no data file is opened.
    """
    dates = stored_fact_dates(spark, gold_path)
    return datetime.date.fromisoformat(dates[-1]) if dates else None


def gold_full_load(
    spark: SparkSession,
    silver: DataFrame,
    gold_path: str,
    on_dimensions_written: Callable[[], None] | None = None,
) -> None:
    """Load all of ``silver`` into the star: dimensions first, then the fact.

    The fact is written in one job that replaces the table, so a failure
    leaves no partial fact, and a rerun reuses the stored dimensions (their
    members are all present) and ends with the same tables.
    """
    dims = load_dimensions(spark, silver, gold_path)
    if on_dimensions_written is not None:
        on_dimensions_written()
    fact = fact_rows(spark, silver, dims, 0)
    write_fact(fact, gold_path, "overwrite")
    claim_trip_ids(fact, gold_path, 0)


def silver_after(silver_with_period: DataFrame, mark) -> DataFrame:
    """Silver rows dated strictly after the mark (all rows when None).

    The period predicate is on silver's partition columns, so folders of
    months before the mark are pruned before any file is opened.
    """
    if mark is None:
        return silver_with_period
    period = F.concat_ws("-", F.col("year"), F.col("month"))
    return silver_with_period.where(
        (period >= F.lit(mark.strftime("%Y-%m"))) & (F.col("pickup_date") > F.lit(mark))
    )


def incremental_gold(spark: SparkSession, silver_with_period: DataFrame, gold_path: str) -> int:
    """Append silver rows dated after the stored mark; returns rows loaded.

    Dimension ids continue above the stored maxima and new trips are
    numbered above the largest stored trip id. Rows dated on or before the
    mark never load, so a rerun adds nothing.
    """
    mark = high_water_mark(spark, gold_path)
    offset = highest_trip_id(spark, gold_path)
    fresh = silver_after(silver_with_period, mark).drop("year", "month")
    if fresh.isEmpty():
        return 0
    dims = load_dimensions(spark, fresh, gold_path)
    written = Observation()
    fact = fact_rows(spark, fresh, dims, offset)
    claim_trip_ids(fact, gold_path, offset)
    write_fact(fact, gold_path, "append", written)
    return written.get["rows"]


def bronze_to_gold(
    spark: SparkSession, bronze_path: str, silver_path: str, gold_path: str, year: int, month: int
) -> None:
    """Take one landed month through silver into the star.

    The month's silver partition is rebuilt, new dimension members are
    added, and every fact date of the month is replaced by the month's
    silver rows, numbered above the largest stored trip id. Other months
    are untouched, so months can load in any order and be reloaded.
    """
    silver_month(spark, bronze_path, silver_path, f"{year:04d}", f"{month:02d}")
    silver_month_to_gold(spark, silver_path, gold_path, year, month)


def silver_month_to_gold(spark: SparkSession, silver_path: str, gold_path: str, year: int, month: int) -> None:
    """Replace one month's facts by its stored silver rows, older or newer than
    what the star holds. Other months and stored ids do not change."""
    y, m = f"{year:04d}", f"{month:02d}"
    period = scan_silver(spark, silver_path, with_period=True).where((F.col("year") == y) & (F.col("month") == m))
    period = period.drop("year", "month")
    dims = load_dimensions(spark, period, gold_path)
    offset = highest_trip_id(spark, gold_path)
    fact = fact_rows(spark, period, dims, offset, month=(year, month))
    claim_trip_ids(fact, gold_path, offset)
    replace_fact_month(fact, gold_path, year, month)


def upsert_fact(spark: SparkSession, fixes: DataFrame, gold_path: str) -> int:
    """Apply corrections by trip id, rewriting only the dates they change.

    Returns the number of trips changed. Fixes with a NULL or unknown trip id
    change nothing and are written to ``rejected_fixes`` beside the fact.
    Applying the same fixes twice changes nothing more.
    """
    slim = fixes.select("fix_id", "trip_id", "fixed_at", *CORRECTABLE_COLUMNS)
    fact = scan_fact(spark, gold_path)
    judged = classify_fixes(slim, fact).where(F.col("status").isin("null_trip", "unmatched"))
    judged.write.mode("overwrite").parquet(f"{gold_path}/rejected_fixes")
    winners = winning_fixes(slim)
    changes = {r["pickup_date"]: r["trips"] for r in corrected_trips(fact, winners).groupBy("pickup_date").agg(F.count("*").alias("trips")).collect()}
    if changes:
        stored = scan_or_empty(spark, f"{gold_path}/fact_trips", FACT_STORED_SCHEMA)
        months = sorted({f"{d:%Y-%m}" for d in changes})
        affected = stored.where(F.col("pickup_month").isin(months) & F.col("pickup_date").isin(list(changes))).select(*FACT_COLUMNS)
        write_fact(with_fixes(affected, winners), gold_path, "dynamic")
    return sum(changes.values())


def table_row_counts(spark: SparkSession, gold_path: str) -> DataFrame:
    """Row count of every gold table, read back from storage."""
    star = read_star(spark, gold_path)
    parts = [star[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name in GOLD_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

