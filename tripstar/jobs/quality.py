"""Data-quality jobs over the raw feeds and the landed bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstar.jobs.lakehouse import fresh_layout, raw_arrivals, raw_fixes, raw_text, raw_trips, shared_layers, silver_of, star_of
from tripstar.plans import reports as r
from tripstar.plans.rejects import quarantine_all_months, scan_quarantine
from tripstar.sources.bronze import scan_bronze
from tripstar.sources.raw import table_path


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_bronze(spark, shared_layers(spark, data_dir, "bronze").bronze)


def normalized_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {
        "trip_records": spark.read.parquet(table_path(data_dir, "trip_records")).columns,
        "legacy_trip_text": raw_text(spark, data_dir).columns,
    }
    return r.normalized_column_names(tables, spark)


def typed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.typed_trip_rows(_bronze(spark, data_dir))


def zone_fare_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.fare_bounds_report(_bronze(spark, data_dir))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.fare_outliers(_bronze(spark, data_dir))


def rejected_trips_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.rejected_trips_by_rule(_bronze(spark, data_dir))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.stage_row_counts(_bronze(spark, data_dir))


def vendor_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.vendor_quality(_bronze(spark, data_dir))


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.duplicate_trip_report(raw_trips(spark, data_dir))


def stray_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.stray_row_report(raw_trips(spark, data_dir))


def null_profile_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.null_profile_by_month(raw_trips(spark, data_dir))


def total_amount_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.total_amount_mismatch(raw_trips(spark, data_dir))


def period_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.period_from_filename(raw_arrivals(spark, data_dir))


def latest_file_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.latest_file_per_period(raw_arrivals(spark, data_dir))


def text_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.text_parse_failures(raw_text(spark, data_dir))


def fix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.fix_audit(raw_fixes(spark, data_dir), star_of(spark, data_dir)["fact_trips"])


def fare_bound_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.fare_bound_sensitivity(_bronze(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.load_reconciliation(silver_of(spark, data_dir), star_of(spark, data_dir)["fact_trips"])


def trip_amount_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.trip_amount_history(raw_fixes(spark, data_dir), star_of(spark, data_dir)["fact_trips"])


def reports_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly revenue reports from August 2024 to September 2025."""
    fact = star_of(spark, data_dir)["fact_trips"]
    return r.reports_as_of(fact, raw_fixes(spark, data_dir), raw_arrivals(spark, data_dir), "2024-08-01", "2025-09-01")


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw trips that cleaning rejects, with the reasons, stored by month."""
    path = f"{fresh_layout(spark, 'quarantine').root}/rejected_trips"
    quarantine_all_months(_bronze(spark, data_dir), path)
    return scan_quarantine(spark, path)
