"""Data-quality and monitoring reports over the raw feeds and the cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tripstar.functions.names import DROPPED_COLUMNS, match_ignoring_case, silver_name
from tripstar.functions.parsing import is_blank, parse_decimal, parse_timestamp
from tripstar.functions.periods import file_name, is_monthly_file, period_month_text, period_year_text
from tripstar.operators.clean import (
    RULES,
    STAGES,
    all_rules_pass,
    attach_fare_bounds,
    judge_trips,
    typed_trips,
    zone_fare_bounds,
)
from tripstar.operators.fact import CORRECTABLE_COLUMNS, classify_fixes, distinct_fixes
from tripstar.schemas import RAW_COLUMNS, RAW_MEASURE_COLUMNS, TRIP_RECORD_SCHEMA, TYPED_NAMES
from tripstar.sources.bronze import with_file_period

# How many tasks share the rows of one file split where a task holds all its rows.
PARTS_PER_SPLIT = 8


def _unpivot(df: DataFrame, ids: list[str], columns: dict[str, str], name_col: str, value_col: str) -> DataFrame:
    """Turn one column per item into one row per item (a SQL stack)."""
    pairs = ", ".join(f"'{label}', `{col}`" for label, col in columns.items())
    return df.selectExpr(*[f"`{i}`" for i in ids], f"stack({len(columns)}, {pairs}) as ({name_col}, {value_col})")


def normalized_column_names(named_tables: dict[str, list[str]], spark: SparkSession) -> DataFrame:
    """Silver name of every raw column of each feed; dropped columns are not
    listed. Names are matched to the published feed ignoring case first."""
    rows = []
    for table, columns in named_tables.items():
        canonical = match_ignoring_case(columns, RAW_COLUMNS)
        dropped = {d.lower() for d in DROPPED_COLUMNS}
        for c in columns:
            if c.lower() in dropped:
                continue
            rows.append((table, c, silver_name(canonical[c])))
    schema = StructType(
        [StructField("table_name", StringType()), StructField("source_name", StringType()), StructField("normalized_name", StringType())]
    )
    return spark.createDataFrame(rows, schema)


def typed_trip_rows(bronze: DataFrame) -> DataFrame:
    """Typed trips that have every key field and a pickup before the dropoff;
    codes stay numeric and there is no period test yet."""
    judged = judge_trips(typed_trips(bronze))
    return judged.where(F.col("ok_time_order") & F.col("ok_null_keys")).select("year", "month", *TYPED_NAMES)


def fare_bounds_report(bronze: DataFrame) -> DataFrame:
    """Fare mean, sample deviation and three-sigma bound per period and zone."""
    return zone_fare_bounds(judge_trips(typed_trips(bronze))).select(
        "year", "month", "pickup_location_id", "fares", "mean_fare", "stddev_fare", "upper_bound"
    )


def fare_outliers(bronze: DataFrame) -> DataFrame:
    """Rows of the fare statistics whose fare is above their zone's bound."""
    judged = attach_fare_bounds(judge_trips(typed_trips(bronze)))
    out = judged.where(
        F.col("ok_base") & ~F.col("ok_fare_bound") & (F.col("fare_amount") > F.col("upper_bound"))
    )
    return out.select(
        "year",
        "month",
        "pickup_location_id",
        "pickup_datetime",
        "dropoff_location_id",
        "fare_amount",
        "upper_bound",
        (F.col("fare_amount") - F.col("upper_bound")).alias("excess"),
    )


def _judged_with_bounds(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return attach_fare_bounds(judge_trips(typed_trips(bronze, keep)))


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def stage_row_counts(bronze: DataFrame) -> DataFrame:
    """Rows per period after each cleaning step."""
    j = _judged_with_bounds(bronze)
    c = F.col
    after_time = c("ok_time_order")
    after_keys = after_time & c("ok_null_keys")
    after_period = after_keys & c("ok_period")
    kept = all_rules_pass()
    return j.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        _count_if(after_time).alias("after_time_order"),
        _count_if(after_keys).alias("after_null_keys"),
        _count_if(after_period).alias("after_period"),
        _count_if(kept).alias("after_rules"),
        _count_if(kept).alias("silver_rows"),
    )


def rejected_trips_by_rule(bronze: DataFrame) -> DataFrame:
    """Per period, rows each stage rejects (counted on the survivors of the
    stages before it) and rows each validity rule fails among the rows that
    pass the stages; a row may fail several rules."""
    j = _judged_with_bounds(bronze)
    c = F.col
    failed = {
        "time_order": ~c("ok_time_order"),
        "null_keys": c("ok_time_order") & ~c("ok_null_keys"),
        "period": c("ok_time_order") & c("ok_null_keys") & ~c("ok_period"),
    }
    for rule in RULES:
        failed[rule] = c("ok_base") & ~c(f"ok_{rule}")
    wide = j.groupBy("year", "month").agg(*[_count_if(cond).alias(name) for name, cond in failed.items()])
    assert list(failed) == STAGES + RULES
    return _unpivot(wide, ["year", "month"], {n: n for n in failed}, "rule", "failed")


def vendor_quality(bronze: DataFrame) -> DataFrame:
    """Raw rows and rows that reach silver per reporting vendor."""
    j = _judged_with_bounds(bronze, keep=("VendorID",))
    return (
        j.groupBy(F.col("VendorID").alias("vendor_id"))
        .agg(F.count(F.lit(1)).alias("bronze_rows"), _count_if(all_rules_pass()).alias("kept_rows"))
        .withColumn("kept_share", F.col("kept_rows") / F.col("bronze_rows"))
    )


def duplicate_trip_report(raw: DataFrame) -> DataFrame:
    """Rows delivered more than once, per period of their file.

    Rows are grouped on every column (grouping treats NULL as equal to NULL
    and NaN as equal to NaN). Most rows differ, so a task holds nearly all that
    it reads. They are first dealt into several parts for each file split, which
    keeps what a task holds well below a split's size however many trips there are.
    """
    parts = max(int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")), PARTS_PER_SPLIT * raw.rdd.getNumPartitions())
    groups = raw.repartition(parts, *raw.columns).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    with_period = with_file_period(groups)
    return with_period.groupBy("year", "month").agg(
        F.sum("copies").alias("rows"),
        _count_if(F.col("copies") > 1).alias("duplicate_groups"),
        F.sum(F.col("copies") - 1).cast("long").alias("extra_rows"),
    )


def stray_row_report(raw: DataFrame) -> DataFrame:
    """Rows whose pickup month differs from the month of their file."""
    rows = with_file_period(raw).where(F.col("tpep_pickup_datetime").isNotNull())
    pickup_period = F.date_format("tpep_pickup_datetime", "yyyy-MM")
    return (
        rows.withColumn("pickup_period", pickup_period)
        .where(F.col("pickup_period") != F.concat_ws("-", "year", "month"))
        .groupBy("year", "month", "pickup_period")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("tpep_pickup_datetime").alias("earliest_pickup"),
            F.max("tpep_pickup_datetime").alias("latest_pickup"),
        )
    )


def null_profile_by_month(raw: DataFrame) -> DataFrame:
    """Per period and source column: rows and values that are NULL (or NaN
    in a double column). All 20 columns appear for every period."""
    doubles = {f.name for f in TRIP_RECORD_SCHEMA.fields if isinstance(f.dataType, DoubleType)}

    def missing(col: str) -> Column:
        c = F.col(col)
        return c.isNull() | F.isnan(c) if col in doubles else c.isNull()

    wide = with_file_period(raw).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"), *[_count_if(missing(c)).alias(c) for c in RAW_MEASURE_COLUMNS]
    )
    return _unpivot(wide, ["year", "month", "rows"], {c: c for c in RAW_MEASURE_COLUMNS}, "column_name", "missing").select(
        "year", "month", "column_name", "rows", "missing"
    )


# Parts that should add up to the total; NULL counts as 0.
TOTAL_PARTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
]
MISMATCH_TOLERANCE = 0.005


def total_amount_mismatch(raw: DataFrame) -> DataFrame:
    """Per period: rows tested, rows whose total differs from the sum of its
    parts by more than half a cent, and the net difference of those rows."""
    tested = with_file_period(raw).where(
        F.col("total_amount").isNotNull()
        & ~F.isnan("total_amount")
        & F.col("fare_amount").isNotNull()
        & ~F.isnan("fare_amount")
    )
    parts = sum((F.coalesce(F.col(p), F.lit(0.0)) for p in TOTAL_PARTS[1:]), F.col(TOTAL_PARTS[0]))
    diff = F.col("total_amount") - parts
    mismatched = F.abs(diff) > MISMATCH_TOLERANCE
    return tested.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("tested_rows"),
        _count_if(mismatched).alias("mismatched_rows"),
        F.sum(F.when(mismatched, diff)).alias("net_difference"),
    )


def period_from_filename(arrivals: DataFrame) -> DataFrame:
    """Year, month and validity of every arrival's file name."""
    name = file_name(F.col("file_key"))
    return (
        arrivals.dropDuplicates()
        .select(
            "arrival_id",
            name.alias("file_name"),
        )
        .select(
            "arrival_id",
            "file_name",
            period_year_text(F.col("file_name")).cast("int").alias("year"),
            period_month_text(F.col("file_name")).cast("int").alias("month"),
            is_monthly_file(F.col("file_name")).alias("valid"),
        )
    )


def latest_file_per_period(arrivals: DataFrame) -> DataFrame:
    """Per period with a well-formed file: arrivals, first arrival and the
    latest arrival (ties to the larger id) with its name and size."""
    distinct = arrivals.dropDuplicates()
    named = distinct.withColumn("file_name", file_name(F.col("file_key")))
    valid = named.where(is_monthly_file(F.col("file_name"))).withColumns(
        {
            "year": period_year_text(F.col("file_name")).cast("int"),
            "month": period_month_text(F.col("file_name")).cast("int"),
        }
    )
    latest = F.max_by(
        F.struct("arrival_id", "arrived_at", "file_name", "size_bytes"), F.struct("arrived_at", "arrival_id")
    )
    return valid.groupBy("year", "month").agg(
        F.countDistinct("arrival_id").alias("arrivals"),
        F.min("arrived_at").alias("first_arrived_at"),
        latest.alias("l"),
    ).select(
        "year",
        "month",
        "arrivals",
        "first_arrived_at",
        F.col("l.arrival_id").alias("latest_arrival_id"),
        F.col("l.arrived_at").alias("latest_arrived_at"),
        F.col("l.file_name").alias("latest_file_name"),
        F.col("l.size_bytes").alias("latest_size_bytes"),
    )


def text_parse_failures(text: DataFrame) -> DataFrame:
    """Per typed column of the text export: rows, blank values, present
    values that cannot be read as their type, and the smallest such value."""
    canonical = match_ignoring_case(text.columns, RAW_COLUMNS)
    skipped = {"store_and_fwd_flag", "source_file"}
    columns = [c for c in text.columns if canonical[c] in RAW_COLUMNS and canonical[c] not in skipped]
    time_columns = {"tpep_pickup_datetime", "tpep_dropoff_datetime"}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, col in enumerate(columns):
        c = F.col(f"`{col}`")
        parsed = parse_timestamp(c) if canonical[col] in time_columns else parse_decimal(c)
        unreadable = ~is_blank(c) & parsed.isNull()
        aggs += [
            _count_if(is_blank(c)).alias(f"b{i}"),
            _count_if(unreadable).alias(f"u{i}"),
            F.min(F.when(unreadable, c)).alias(f"e{i}"),
        ]
    wide = text.agg(*aggs)
    items = ", ".join(f"'{col}', `b{i}`, `u{i}`, `e{i}`" for i, col in enumerate(columns))
    return wide.selectExpr(
        "rows", f"stack({len(columns)}, {items}) as (column_name, blank, unreadable, example)"
    ).select("column_name", "rows", "blank", "unreadable", "example")


def fix_audit(fixes: DataFrame, fact: DataFrame) -> DataFrame:
    """Number of fixes and of distinct trips per correction status."""
    return (
        classify_fixes(fixes, fact)
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("fixes"), F.countDistinct("trip_id").alias("trips"))
    )


def trip_amount_history(fixes: DataFrame, fact: DataFrame) -> DataFrame:
    """Every version of a corrected trip's amounts with the time it held.

    Version 0 has the loaded amounts. Of several fixes at one instant the largest
    fix_id counts. Where a fix has NULL, the loaded amount holds again. Fixes
    without a known trip are left out.
    """
    amounts = CORRECTABLE_COLUMNS
    fix = F.struct("fix_id", "fixed_by", "reason", *amounts)
    versions = (
        distinct_fixes(fixes).where(F.col("trip_id").isNotNull())
        .groupBy("trip_id", F.col("fixed_at").alias("valid_from")).agg(F.max_by(fix, "fix_id").alias("fix"))
    )
    loaded = fact.select("trip_id", *amounts).join(versions.select("trip_id").distinct(), "trip_id", "left_semi")
    corrected = versions.join(loaded, "trip_id").select(
        "trip_id", "valid_from", *[F.coalesce(f"fix.{c}", c).alias(c) for c in amounts], "fix.fix_id", "fix.fixed_by", "fix.reason"
    )
    in_order = Window.partitionBy("trip_id").orderBy(F.col("valid_from").asc_nulls_first())
    return corrected.unionByName(loaded, allowMissingColumns=True).select(
        "trip_id", (F.row_number().over(in_order) - 1).alias("version"), "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"),
        *amounts, "fix_id", "fixed_by", "reason",
    )


def reports_as_of(fact: DataFrame, fixes: DataFrame, arrivals: DataFrame, first: str, last: str) -> DataFrame:
    """Monthly revenue as it was known at the start of each month from ``first``
    to ``last``.

    A report covers the months whose file had arrived before its date. A trip counts
    with the total of its latest fix made before that date (ties to the larger
    fix_id), or with its loaded total if it has none or that fix has no total. The
    months' loaded revenue is summed once; each fix then adds its difference to the
    reports in which it was the latest, so trips are not read again for each report.
    """
    dates = F.transform(F.expr(f"sequence(date'{first}', date'{last}', interval 1 month)"), lambda d: d.cast("timestamp_ntz"))
    versions = (
        distinct_fixes(fixes).where(F.col("trip_id").isNotNull())
        .groupBy("trip_id", "fixed_at").agg(F.max_by(F.struct("total_amount"), "fix_id").alias("fix"))
    )
    until = F.lead("fixed_at").over(Window.partitionBy("trip_id").orderBy("fixed_at"))
    held = F.filter(dates, lambda d: (d > F.col("fixed_at")) & F.coalesce(d <= F.col("until"), F.lit(True)))
    known = versions.withColumn("until", until).where("fix.total_amount is not null").select("trip_id", F.explode(held).alias("at"), "fix.total_amount")

    month = [F.year("pickup_date").alias("year"), F.month("pickup_date").alias("month")]
    loaded = fact.select("trip_id", *month, F.col("total_amount").alias("loaded"))
    changes = known.join(loaded, "trip_id").groupBy("at", "year", "month").agg(
        F.count("*").alias("corrected_trips"), F.sum(F.col("total_amount") - F.coalesce("loaded", F.lit(0.0))).alias("change"),
    )
    arrived = latest_file_per_period(arrivals).select("year", "month", "first_arrived_at")
    months = loaded.groupBy("year", "month").agg(F.count("*").alias("trips"), F.sum("loaded").alias("revenue")).join(arrived, ["year", "month"])
    covered = months.withColumn("at", F.explode(F.filter(dates, lambda d: d > F.col("first_arrived_at"))))
    return covered.join(changes, ["at", "year", "month"], "left").select(
        F.col("at").cast("date").alias("report_date"), "year", "month", "trips", F.coalesce("corrected_trips", F.lit(0)).cast("long").alias("corrected_trips"),
        (F.coalesce("revenue", F.lit(0.0)) + F.coalesce("change", F.lit(0.0))).alias("revenue"),
    )


# Multiples of the zone's standard deviation compared by the sensitivity report.
SENSITIVITY_SIGMAS = (2.0, 3.0, 4.0)


def fare_bound_sensitivity(bronze: DataFrame, sigmas=SENSITIVITY_SIGMAS) -> DataFrame:
    """Per period and multiple k: rows the fare rule would remove with a
    bound of mean + k standard deviations, and zones that have a bound.

    The zone statistics are computed once and broadcast (after a size
    check); each k is a conditional count over the same joined rows.
    """
    from tripstar.operators.joins import checked_broadcast

    judged = judge_trips(typed_trips(bronze))
    stats = zone_fare_bounds(judged).select("year", "month", "pickup_location_id", "mean_fare", "stddev_fare")
    rows = judged.where(F.col("ok_base") & F.col("fare_amount").isNotNull()).join(
        checked_broadcast(stats), ["year", "month", "pickup_location_id"]
    )
    fare, mean, sd = F.col("fare_amount"), F.col("mean_fare"), F.col("stddev_fare")
    per_k = rows.groupBy("year", "month").agg(
        *[_count_if((sd > 0) & (fare > mean + F.lit(k) * sd)).alias(f"k{i}") for i, k in enumerate(sigmas)]
    )
    zones = stats.where(F.col("stddev_fare").isNotNull()).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("zones_with_bound")
    )
    items = ", ".join(f"{float(k)}D, k{i}" for i, k in enumerate(sigmas))
    long = per_k.selectExpr("year", "month", f"stack({len(sigmas)}, {items}) as (sigmas, outliers)")
    return long.join(zones, ["year", "month"], "left").select(
        "year", "month", F.col("sigmas").cast("double"), "outliers",
        F.coalesce(F.col("zones_with_bound"), F.lit(0)).cast("long").alias("zones_with_bound"),
    )


def load_reconciliation(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Per pickup month: rows and revenue in silver against the fact table.

    Both sides are aggregated to one row per month before they are joined,
    so the check costs two scans and no large shuffle. A month the star is
    missing rows for (for instance rows an incremental load skipped because
    they were dated before its mark) shows a positive missing_rows.
    """
    def monthly(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(
            F.year("pickup_date").alias("year"), F.month("pickup_date").alias("month")
        ).agg(F.count(F.lit(1)).alias(f"{prefix}_rows"), F.sum("total_amount").alias(f"{prefix}_revenue"))

    joined = monthly(silver, "silver").join(monthly(fact, "fact"), ["year", "month"], "full_outer")
    silver_rows = F.coalesce(F.col("silver_rows"), F.lit(0))
    fact_rows = F.coalesce(F.col("fact_rows"), F.lit(0))
    return joined.select(
        "year",
        "month",
        silver_rows.alias("silver_rows"),
        fact_rows.alias("fact_rows"),
        (silver_rows - fact_rows).alias("missing_rows"),
        F.coalesce(F.col("silver_revenue"), F.lit(0.0)).alias("silver_revenue"),
        F.coalesce(F.col("fact_revenue"), F.lit(0.0)).alias("fact_revenue"),
    )
