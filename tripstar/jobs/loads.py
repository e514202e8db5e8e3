"""Load jobs: landing, silver builds, star loads and their scenarios.

Jobs that change stored tables work in a fresh folder of their own, so they
never disturb the shared lakehouse other jobs read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.jobs.lakehouse import (
    Layout,
    fresh_layout,
    raw_arrivals,
    raw_fixes,
    raw_text,
    raw_trips,
    shared_layers,
    silver_of,
    star_of,
)
from tripstar.operators.dimensions import DIMENSION_KEYS
from tripstar.operators.keys import max_id
from tripstar.plans import gold as g
from tripstar.plans import scenarios as sc
from tripstar.plans import silver as s
from tripstar.plans.rejects import recover_stray_trips as recover
from tripstar.plans.summaries import refresh_zone_days, scan_zone_days
from tripstar.schemas import (
    DIMENSION_SCHEMAS,
    FACT_COLUMNS,
    RAW_COLUMNS,
    SILVER_COLUMNS,
    SILVER_WITH_TEXT_COLUMNS,
    SILVER_WITH_TEXT_STORED_SCHEMA,
)
from tripstar.sources.bronze import land_monthly_files as land
from tripstar.sources.bronze import with_file_period
from tripstar.sources.bronze import scan_bronze, scan_bronze_month as scan_month
from tripstar.sources.catalog import LAYER_TABLES, register_tables as register, table_counts
from tripstar.sources.tables import scan_fact, scan_silver

# The first half of the trip feed: July to December 2024.
FIRST_HALF = [(2024, m) for m in range(7, 13)]


def land_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = fresh_layout(spark, "land")
    land(raw_trips(spark, data_dir), layout.bronze)
    return scan_bronze(spark, layout.bronze).select(*RAW_COLUMNS, "year", "month")


def scan_bronze_month(spark: SparkSession, data_dir: str, year: str = "2024", month: str = "11") -> DataFrame:
    return scan_month(spark, shared_layers(spark, data_dir, "bronze").bronze, year, month).select(*RAW_COLUMNS)


def silver_month(spark: SparkSession, data_dir: str, year: str = "2024", month: str = "11") -> DataFrame:
    layout = fresh_layout(spark, "silver-month")
    s.silver_month(spark, shared_layers(spark, data_dir, "bronze").bronze, layout.silver, year, month)
    return scan_silver(spark, layout.silver)


def silver_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_of(spark, data_dir)


def silver_from_text_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text export's months, written to silver beside the typed ones."""
    layout, text = fresh_layout(spark, "silver-text"), raw_text(spark, data_dir)
    s.silver_all_months(spark, shared_layers(spark, data_dir, "bronze").bronze, layout.silver)
    s.silver_from_text_feed(text, layout.silver)
    months = with_file_period(text.select("source_file").distinct()).select("year", "month").distinct()
    stored = spark.read.schema(SILVER_WITH_TEXT_STORED_SCHEMA).parquet(layout.silver)
    return stored.join(F.broadcast(months), ["year", "month"], "left_semi").select(*SILVER_WITH_TEXT_COLUMNS)


def _read_silver_with_text_columns(spark: SparkSession, silver_path: str) -> DataFrame:
    """Silver read back with the text feed's extra column (NULL for rows of
    the typed feed)."""
    return spark.read.schema(SILVER_WITH_TEXT_STORED_SCHEMA).parquet(silver_path).select(*SILVER_WITH_TEXT_COLUMNS)


def silver_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds written into one silver table and read back together."""
    layout = fresh_layout(spark, "silver-sources")
    land(raw_trips(spark, data_dir), layout.bronze)
    s.silver_all_months(spark, layout.bronze, layout.silver)
    s.silver_from_text_feed(raw_text(spark, data_dir), layout.silver)
    return _read_silver_with_text_columns(spark, layout.silver)


def gold_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = fresh_layout(spark, "gold-full")
    g.gold_full_load(spark, silver_of(spark, data_dir), layout.gold)
    return g.table_row_counts(spark, layout.gold)


def incremental_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """First half of the feed, then everything, then everything again."""
    layout = fresh_layout(spark, "gold-incremental")
    silver = silver_of(spark, data_dir, with_period=True)
    g.incremental_gold(spark, sc.in_periods(silver, FIRST_HALF), layout.gold)
    g.incremental_gold(spark, silver, layout.gold)
    g.incremental_gold(spark, silver, layout.gold)
    return scan_fact(spark, layout.gold)


def _landed(spark: SparkSession, data_dir: str, label: str) -> Layout:
    layout = fresh_layout(spark, label)
    land(raw_trips(spark, data_dir), layout.bronze)
    return layout


def bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month in order of first arrival into an empty star, then
    October 2024 once more."""
    layout = _landed(spark, data_dir, "bronze-to-gold")
    present = sc.stored_periods(spark, layout.bronze)
    order = sc.periods_in_arrival_order(raw_arrivals(spark, data_dir), present) + [(2024, 10)]
    sc.reload_periods(spark, layout.bronze, layout.silver, layout.gold, order)
    return scan_fact(spark, layout.gold)


def backfill_text_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star of the typed feed, extended backwards by the text export's
    months, oldest first."""
    layout = fresh_layout(spark, "text-backfill")
    g.gold_full_load(spark, silver_of(spark, data_dir), layout.gold)
    s.silver_from_text_feed(raw_text(spark, data_dir), layout.silver)
    for year, month in sc.stored_periods(spark, layout.silver):
        g.silver_month_to_gold(spark, layout.silver, layout.gold, year, month)
    return scan_fact(spark, layout.gold)


def recover_stray_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid trips that were filed with another month's file into a
    full star; returns the trips this adds."""
    layout, shared = fresh_layout(spark, "strays"), shared_layers(spark, data_dir, "bronze")
    g.gold_full_load(spark, silver_of(spark, data_dir), layout.gold)
    last = max_id(scan_fact(spark, layout.gold), "trip_id")
    recover(spark, scan_bronze(spark, shared.bronze), sc.stored_periods(spark, shared.bronze), layout.gold)
    return scan_fact(spark, layout.gold).where(F.col("trip_id") > last)


def refresh_zone_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily zone summary kept up to date through two loads and the
    corrections."""
    layout = fresh_layout(spark, "zone-days")
    summary = f"{layout.root}/zone_days"
    silver = silver_of(spark, data_dir, with_period=True)
    for part in (sc.in_periods(silver, FIRST_HALF), silver):
        g.incremental_gold(spark, part, layout.gold)
        refresh_zone_days(spark, layout.gold, summary)
    g.upsert_fact(spark, raw_fixes(spark, data_dir), layout.gold)
    refresh_zone_days(spark, layout.gold, summary)
    return scan_zone_days(spark, summary)


def reload_republished_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load, then a reload of every month whose file was republished."""
    layout = _landed(spark, data_dir, "reload")
    s.silver_all_months(spark, layout.bronze, layout.silver)
    g.gold_full_load(spark, scan_silver(spark, layout.silver), layout.gold)
    present = set(sc.stored_periods(spark, layout.bronze))
    again = [p for p in sc.republished_periods(raw_arrivals(spark, data_dir)) if p in present]
    sc.reload_periods(spark, layout.bronze, layout.silver, layout.gold, again)
    return scan_fact(spark, layout.gold)


def monthly_backfill_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = fresh_layout(spark, "backfill")
    silver = silver_of(spark, data_dir, with_period=True)
    present = sc.stored_periods(spark, shared_layers(spark, data_dir, "silver").silver)
    order = sc.periods_in_arrival_order(raw_arrivals(spark, data_dir), present)
    runs = sc.backfill_sequence(spark, silver, layout.gold, order)
    return spark.createDataFrame(
        runs, "run_no int, year int, month int, loaded_rows bigint, fact_rows bigint, max_trip_id bigint"
    )


def resume_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = silver_of(spark, data_dir)
    resumed, clean = fresh_layout(spark, "resumed"), fresh_layout(spark, "uninterrupted")
    sc.interrupted_then_resumed(spark, silver, resumed.gold)
    g.gold_full_load(spark, silver, clean.gold)
    return sc.compare_stars(spark, resumed.gold, clean.gold)


def upsert_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = fresh_layout(spark, "upsert")
    g.gold_full_load(spark, silver_of(spark, data_dir), layout.gold)
    g.upsert_fact(spark, raw_fixes(spark, data_dir), layout.gold)
    return scan_fact(spark, layout.gold)


def register_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = shared_layers(spark, data_dir)
    locations = {"bronze": layout.bronze, "silver": layout.silver}
    locations.update({name: f"{layout.gold}/{name}" for name in LAYER_TABLES if name not in locations})
    database = "trips_lakehouse"
    register(spark, database, locations, f"{layout.root}/warehouse")
    return table_counts(spark, database, list(LAYER_TABLES))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_of(spark, data_dir)["dim_date"]


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_of(spark, data_dir)["dim_time"]


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_of(spark, data_dir)["dim_location"]


def dim_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_of(spark, data_dir)["dim_rate_code"]


def dim_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_of(spark, data_dir)["dim_payment_type"]


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_of(spark, data_dir)["fact_trips"]


def first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return star_of(spark, data_dir)["fact_trips"].orderBy("trip_id").limit(n).select(*FACT_COLUMNS)


def _first_half_star(spark: SparkSession, data_dir: str) -> Layout:
    layout = fresh_layout(spark, "first-half")
    silver = silver_of(spark, data_dir, with_period=True)
    g.gold_full_load(spark, sc.in_periods(silver, FIRST_HALF).select(*SILVER_COLUMNS), layout.gold)
    return layout


def load_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.load_state(spark, _first_half_star(spark, data_dir).gold)


def merge_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimensions of the first half merged with members of all silver rows."""
    layout = _first_half_star(spark, data_dir)
    dims = g.load_dimensions(spark, silver_of(spark, data_dir), layout.gold)
    labels = {
        "dim_date": "date",
        "dim_time": "time",
        "dim_location": "location",
        "dim_rate_code": "rate_code",
        "dim_payment_type": "payment_type",
    }
    flags = {"dim_location": "is_airport", "dim_payment_type": "is_cancellation"}
    parts = []
    for name in DIMENSION_SCHEMAS:
        key, id_col = DIMENSION_KEYS[name]
        natural = F.date_format(key, "yyyy-MM-dd") if name == "dim_date" else F.col(key).cast("string")
        parts.append(
            dims[name].select(
                F.lit(labels[name]).alias("dimension"),
                natural.alias("natural_key"),
                (F.col(id_col) if id_col else F.lit(None)).cast("long").alias("id"),
                (F.col(flags[name]) if name in flags else F.lit(None)).cast("boolean").alias("flag"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_rows_skipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in order of first arrival and the rows a strict high-water
    mark would skip for each."""
    silver = silver_of(spark, data_dir, with_period=True)
    present = sc.stored_periods(spark, shared_layers(spark, data_dir, "silver").silver)
    order = sc.periods_in_arrival_order(raw_arrivals(spark, data_dir), present)
    return sc.late_rows_skipped(spark, silver, order)
