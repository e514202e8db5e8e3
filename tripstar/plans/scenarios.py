"""Multi-run loads: backfills in arrival order, reloads of republished
months, and recovery from a load that stopped half-way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.periods import file_name, is_monthly_file, period_month_text, period_year_text
from tripstar.operators.keys import max_id
from tripstar.plans.gold import bronze_to_gold, gold_full_load, high_water_mark, incremental_gold, read_star
from tripstar.schemas import GOLD_TABLES
from tripstar.sources.tables import partition_values, scan_fact


def arrival_periods(arrivals: DataFrame) -> DataFrame:
    """Well-formed arrivals with the (year, month) of their file name."""
    named = arrivals.dropDuplicates().withColumn("file_name", file_name(F.col("file_key")))
    return named.where(is_monthly_file(F.col("file_name"))).select(
        period_year_text(F.col("file_name")).cast("int").alias("year"),
        period_month_text(F.col("file_name")).cast("int").alias("month"),
        "arrival_id",
        "arrived_at",
    )


def periods_in_arrival_order(arrivals: DataFrame, present: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Periods of ``present`` ordered by the first arrival of their file;
    periods that never arrived come last, in calendar order."""
    first = {
        (r["year"], r["month"]): r["first"]
        for r in arrival_periods(arrivals).groupBy("year", "month").agg(F.min("arrived_at").alias("first")).collect()
    }
    arrived = sorted((p for p in present if p in first), key=lambda p: (first[p], p))
    return arrived + sorted(p for p in present if p not in first)


def republished_periods(arrivals: DataFrame) -> list[tuple[int, int]]:
    """Periods whose well-formed file arrived under more than one arrival id."""
    rows = (
        arrival_periods(arrivals)
        .groupBy("year", "month")
        .agg(F.countDistinct("arrival_id").alias("n"))
        .where(F.col("n") > 1)
        .collect()
    )
    return sorted((r["year"], r["month"]) for r in rows)


def stored_periods(spark: SparkSession, table_path: str) -> list[tuple[int, int]]:
    """The (year, month) partitions present in a bronze or silver table,
    from its folder names."""
    return [(int(y), int(m)) for y, m in partition_values(spark, table_path, ["year", "month"])]


def in_periods(df: DataFrame, periods: list[tuple[int, int]]) -> DataFrame:
    """Rows of the listed periods, by the year/month partition columns."""
    keys = [f"{y:04d}-{m:02d}" for y, m in periods]
    return df.where(F.concat_ws("-", "year", "month").isin(keys))


def backfill_sequence(
    spark: SparkSession, silver_with_period: DataFrame, gold_path: str, periods: list[tuple[int, int]]
) -> list[tuple]:
    """Run the incremental load once per period in the given order, each run
    over silver of all periods so far; returns one summary per run."""
    summaries = []
    for k, (year, month) in enumerate(periods, start=1):
        loaded = incremental_gold(spark, in_periods(silver_with_period, periods[:k]), gold_path)
        fact = scan_fact(spark, gold_path)
        stats = fact.agg(F.count(F.lit(1)), F.coalesce(F.max("trip_id"), F.lit(0))).collect()[0]
        summaries.append((k, year, month, loaded, int(stats[0]), int(stats[1])))
    return summaries


def reload_periods(
    spark: SparkSession, bronze_path: str, silver_path: str, gold_path: str, periods: list[tuple[int, int]]
) -> None:
    for year, month in periods:
        bronze_to_gold(spark, bronze_path, silver_path, gold_path, year, month)


class SimulatedStop(RuntimeError):
    """Raised to stop a load between its dimension and fact writes."""


def interrupted_then_resumed(spark: SparkSession, silver: DataFrame, gold_path: str) -> None:
    """A full load that stops after writing dimensions, then runs again."""

    def stop() -> None:
        raise SimulatedStop("load stopped before the fact write")

    try:
        gold_full_load(spark, silver, gold_path, on_dimensions_written=stop)
    except SimulatedStop:
        pass
    gold_full_load(spark, silver, gold_path)


def compare_stars(spark: SparkSession, gold_path: str, expected_path: str) -> DataFrame:
    """Rows of every gold table and whether they equal, ids included, the
    rows of another load. Each pair of tables is compared as multisets in one
    pass: every row must occur as often in one as in the other."""
    got, want = read_star(spark, gold_path), read_star(spark, expected_path)
    rows = []
    for name in GOLD_TABLES:
        a, b = got[name], want[name]
        sides = a.withColumn("__side", F.lit(1)).union(b.select(*a.columns, F.lit(-1)))
        same = sides.groupBy(*a.columns).agg(F.sum("__side").alias("__surplus")).where("__surplus != 0").isEmpty()
        rows.append((name, a.count(), same))
    return spark.createDataFrame(rows, "table_name string, rows bigint, ids_match boolean")


def load_state(spark: SparkSession, gold_path: str) -> DataFrame:
    """Latest loaded pickup date and the largest id of every keyed table,
    each read from the stored table as a single value (0 when empty)."""
    star = read_star(spark, gold_path)
    mark = high_water_mark(spark, gold_path)
    ids = [
        max_id(star["fact_trips"], "trip_id"),
        max_id(star["dim_date"], "date_id"),
        max_id(star["dim_time"], "time_id"),
        max_id(star["dim_rate_code"], "rate_code_id"),
        max_id(star["dim_payment_type"], "payment_type_id"),
    ]
    return spark.createDataFrame(
        [(mark, *ids)],
        "high_water_mark date, max_trip_id bigint, max_date_id bigint, max_time_id bigint, "
        "max_rate_code_id bigint, max_payment_type_id bigint",
    )


def late_rows_skipped(spark: SparkSession, silver_with_period: DataFrame, order: list[tuple[int, int]]) -> DataFrame:
    """For months loaded incrementally in ``order``: per month, its silver
    rows, the high-water mark when it arrives (the latest pickup date of the
    months before it) and the rows that mark would skip.

    The marks come from a table of one row per month; the skipped rows are
    one conditional count over silver joined to that table (broadcast after
    a size check).
    """
    from pyspark.sql import Window

    from tripstar.operators.joins import checked_broadcast

    ranks = spark.createDataFrame(
        [(f"{y:04d}", f"{m:02d}", i) for i, (y, m) in enumerate(order, start=1)],
        "year string, month string, arrival_rank int",
    )
    last_dates = silver_with_period.groupBy("year", "month").agg(F.max("pickup_date").alias("last_date"))
    before = Window.orderBy("arrival_rank").rowsBetween(Window.unboundedPreceding, -1)
    marks = ranks.join(last_dates, ["year", "month"], "left").withColumn(
        "mark", F.max("last_date").over(before)
    )
    joined = silver_with_period.select("year", "month", "pickup_date").join(
        checked_broadcast(marks.select("year", "month", "mark")), ["year", "month"]
    )
    counts = joined.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.sum(F.when(F.col("pickup_date") <= F.col("mark"), 1).otherwise(0)).cast("long").alias("skipped_rows"),
    )
    return marks.join(counts, ["year", "month"], "left").select(
        F.col("arrival_rank"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.coalesce(F.col("silver_rows"), F.lit(0)).alias("silver_rows"),
        F.col("mark").alias("high_water_mark"),
        F.coalesce(F.col("skipped_rows"), F.lit(0)).alias("skipped_rows"),
    )
