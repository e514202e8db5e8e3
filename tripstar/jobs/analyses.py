"""Analysis jobs: each reads the stored star or silver of a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripstar.jobs.lakehouse import silver_of, star_of
from tripstar.operators.dimensions import zone_airport_flags
from tripstar.plans import analytics as a


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.peak_hours(star_of(spark, data_dir))


def seasonal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.seasonal_trends(star_of(spark, data_dir))


def popular_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.popular_zones(star_of(spark, data_dir), 10)


def airport_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.airport_trips(star_of(spark, data_dir))


def revenue_by_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.revenue_by_rate_code(star_of(spark, data_dir))


def payment_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.payment_behavior(star_of(spark, data_dir))


def cancellation_rate_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.cancellation_rate_by_zone(star_of(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.monthly_summary(silver_of(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.daily_revenue(silver_of(spark, data_dir))


def hour_weekday_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.hour_weekday_demand(silver_of(spark, data_dir))


def zone_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.zone_hour_demand(silver_of(spark, data_dir))


def zone_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.zone_first_seen(silver_of(spark, data_dir))


def distinct_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.distinct_periods(silver_of(spark, data_dir))


def approx_median_fare_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.approx_median_fare_by_zone(silver_of(spark, data_dir))


def approx_duration_percentiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.approx_duration_percentiles_by_hour(silver_of(spark, data_dir))


def approx_distinct_zone_pairs_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.approx_distinct_zone_pairs_by_month(silver_of(spark, data_dir))


def top_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.top_zone_pairs(silver_of(spark, data_dir), 20)


def zone_revenue_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.zone_revenue_rank_by_month(silver_of(spark, data_dir), 5)


def card_tip_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.card_tip_rate_by_hour(silver_of(spark, data_dir))


def fare_per_mile_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.fare_per_mile_by_distance_band(silver_of(spark, data_dir))


def average_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.average_speed_by_hour(silver_of(spark, data_dir))


def passenger_count_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.passenger_count_mix(silver_of(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.revenue_rollup(silver_of(spark, data_dir))


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.month_over_month_growth(silver_of(spark, data_dir))


def rolling_7day_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.rolling_7day_trips(silver_of(spark, data_dir))


def airport_zone_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_airport_flags(silver_of(spark, data_dir))


def tip_rate_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.tip_rate_by_zone(silver_of(spark, data_dir))


def congestion_fee_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones before and after New York's congestion fee of 2025."""
    return a.congestion_fee_impact(silver_of(spark, data_dir), date(2025, 1, 1))


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.trips_in_progress(silver_of(spark, data_dir))
