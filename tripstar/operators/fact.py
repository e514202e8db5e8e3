"""The trip fact: key lookups, trip numbering and corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.operators.joins import bounded_broadcast, checked_broadcast
from tripstar.operators.keys import number_rows_by_group, range_partition_count
from tripstar.schemas import FACT_COLUMNS, SILVER_COLUMNS

# Trip ids follow pickup date, then pickup time, then the remaining silver
# columns in silver order, ascending with NULLs first.
TRIP_ORDER = ["pickup_date", "pickup_datetime"] + [
    c for c in SILVER_COLUMNS if c not in ("pickup_date", "pickup_datetime")
]

CORRECTABLE_COLUMNS = ["fare_amount", "tip_amount", "tolls_amount", "total_amount"]


def lookup_keys(silver: DataFrame, dims: dict[str, DataFrame], month=None) -> DataFrame:
    """Attach date_id, time_id, rate_code_id and payment_type_id.

    Hours, rate labels and payment labels are bounded code sets (at most 24,
    6 and 5 rows) and are broadcast as such. The date dimension grows with
    the loaded span: for a load of one ``month`` (year, month) only that
    month's dates (at most 31) are looked up; otherwise its size is checked
    before it is broadcast.
    """
    dates = dims["dim_date"].select("pickup_date", "date_id")
    if month is None:
        dates = checked_broadcast(dates)
    else:
        year, mon = month
        dates = bounded_broadcast(
            dates.where((F.year("pickup_date") == year) & (F.month("pickup_date") == mon))
        )
    hours = bounded_broadcast(dims["dim_time"].select("pickup_hour", "time_id"))
    rates = bounded_broadcast(dims["dim_rate_code"].select("rate_code", "rate_code_id"))
    payments = bounded_broadcast(dims["dim_payment_type"].select("payment_type", "payment_type_id"))
    return (
        silver.join(dates, "pickup_date", "left")
        .join(hours, "pickup_hour", "left")
        .join(rates, "rate_code", "left")
        .join(payments, "payment_type", "left")
    )


def fact_rows(
    spark: SparkSession, silver: DataFrame, dims: dict[str, DataFrame], offset: int = 0, month=None
) -> DataFrame:
    """One fact row per silver row, trip ids offset+1 ... in trip order.

    ``month`` (year, month) tells that every row has its pickup in that month."""
    day, *rest = TRIP_ORDER
    order = [F.col(c).asc_nulls_first() for c in rest]
    numbered = number_rows_by_group(spark, silver.select(*SILVER_COLUMNS), day, order, "trip_id", offset, range_partition_count(spark, silver))
    out = lookup_keys(numbered, dims, month).select(*FACT_COLUMNS)
    out._numbering = numbered._numbering
    return out


def distinct_fixes(fixes: DataFrame) -> DataFrame:
    """Identical repeated correction rows count once."""
    return fixes.dropDuplicates()


def winning_fixes(fixes: DataFrame) -> DataFrame:
    """Per trip_id, the fix with the latest fixed_at, ties to the largest
    fix_id. Built with a grouped max_by, which aggregates partially before
    the shuffle, so a trip corrected very often is no hot spot."""
    ranked = F.struct("fixed_at", "fix_id")
    payload = F.struct("fix_id", *CORRECTABLE_COLUMNS)
    return (
        distinct_fixes(fixes)
        .where(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(F.max_by(payload, ranked).alias("w"))
        .select("trip_id", *[F.col(f"w.{c}").alias(c) for c in ["fix_id"] + CORRECTABLE_COLUMNS])
    )


def classify_fixes(fixes: DataFrame, fact: DataFrame) -> DataFrame:
    """Give every distinct fix one status: null_trip, unmatched, applied
    (the winning fix of its trip) or superseded."""
    distinct = distinct_fixes(fixes)
    fixed_ids = checked_broadcast(distinct.select("trip_id").where(F.col("trip_id").isNotNull()).distinct())
    known = fact.select("trip_id").join(fixed_ids, "trip_id", "left_semi")
    known = known.withColumn("__known", F.lit(True))
    winners = winning_fixes(distinct).select("trip_id", F.col("fix_id").alias("__winner"))
    return (
        distinct.join(known, "trip_id", "left")
        .join(winners, "trip_id", "left")
        .withColumn(
            "status",
            F.when(F.col("trip_id").isNull(), "null_trip")
            .when(F.col("__known").isNull(), "unmatched")
            .when(F.col("fix_id") == F.col("__winner"), "applied")
            .otherwise("superseded"),
        )
        .drop("__known", "__winner")
    )


def _beside_fixes(fact: DataFrame, winners: DataFrame, how: str) -> tuple[DataFrame, dict[str, Column]]:
    """Fact rows with their winning fix, and the values they then have. A NULL
    in a fix keeps the stored value. The fixes are broadcast after a size check,
    so the fact is not shuffled; beyond it the join is a shuffle join."""
    w = checked_broadcast(winners.select("trip_id", *[F.col(c).alias(f"fix_{c}") for c in CORRECTABLE_COLUMNS]))
    return fact.join(w, "trip_id", how), {c: F.coalesce(F.col(f"fix_{c}"), F.col(c)) for c in CORRECTABLE_COLUMNS}


def with_fixes(fact: DataFrame, winners: DataFrame) -> DataFrame:
    """All fact rows, the fixed ones with their new values."""
    joined, values = _beside_fixes(fact, winners, "left")
    return joined.withColumns(values).select(*FACT_COLUMNS)


def corrected_trips(fact: DataFrame, winners: DataFrame) -> DataFrame:
    """Fact rows that a winning fix actually changes, with the new values."""
    joined, values = _beside_fixes(fact, winners, "inner")
    changed = F.lit(False)
    for c, v in values.items():
        changed = changed | ~v.eqNullSafe(F.col(c))
    return joined.where(changed).withColumns(values).select(*FACT_COLUMNS)
