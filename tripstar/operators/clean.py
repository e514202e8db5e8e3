"""Typing and validity rules that take bronze trips to silver.

The rules are expressed as boolean columns on every row (``judge_trips``),
so the silver filter, the stage counts and the rejection report all read the
same definitions. Silver keeps a row only when every flag is true.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripstar.functions import codes
from tripstar.functions.names import match_ignoring_case, silver_names
from tripstar.functions.parsing import parse_decimal, parse_timestamp
from tripstar.functions.timeparts import in_period, trip_duration_minutes
from tripstar.operators.joins import bounded_broadcast, checked_broadcast
from tripstar.schemas import (
    INTEGER_CODE_COLUMNS,
    KEY_COLUMNS,
    RAW_COLUMNS,
    SILVER_COLUMNS,
    TYPED_COLUMNS,
    TYPED_NAMES,
)

# Validity limits of a silver trip.
DISTANCE_RANGE = (0.0, 100.0)
PASSENGER_RANGE = (1, 6)
DURATION_RANGE = (1.0, 240.0)
FARE_BOUND_SIGMAS = 3.0

# Stage and rule names in the order the cleaning applies them.
STAGES = ["time_order", "null_keys", "period"]
RULES = [
    "distance",
    "negative_fare",
    "negative_tip",
    "negative_total",
    "passengers",
    "payment_code",
    "dispute",
    "fare_bound",
    "rate_code",
    "duration",
]


def normalize_trip_columns(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename raw columns to silver names and drop the ones silver ignores.

    Names are first matched to the published feed's names ignoring case, so
    an export whose column names drifted in letter case lands on the same
    silver names. Columns listed in ``keep`` (such as VendorID) pass through
    under their feed name; partition columns year and month are kept.
    """
    feed = match_ignoring_case(raw.columns, RAW_COLUMNS + ["year", "month"])
    passthrough = {"year", "month", "source_file"} | set(keep)
    cols = []
    renamable = [c for c in raw.columns if feed[c] not in passthrough]
    mapping = silver_names([feed[c] for c in renamable])
    for c in raw.columns:
        canonical = feed[c]
        if canonical in passthrough:
            cols.append(F.col(f"`{c}`").alias(canonical))
        elif canonical in mapping:
            cols.append(F.col(f"`{c}`").alias(mapping[canonical]))
    return raw.select(cols)


def _not_nan(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def _as_double(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, StringType):
        return parse_decimal(c)
    return _not_nan(c.try_cast("double"))


def _as_timestamp(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, StringType):
        return parse_timestamp(c)
    return c.try_cast("timestamp_ntz")


def cast_trip_columns(df: DataFrame) -> DataFrame:
    """Give every silver column its type; works for typed and text input.

    NaN becomes NULL, codes go through double and are truncated toward zero
    (so '1.0' is 1), the rate code stays a double so 1.5 matches no code,
    and a column the input lacks is added as a typed NULL.
    """
    exprs = {}
    for name, dtype in TYPED_COLUMNS:
        if name not in df.columns:
            exprs[name] = F.lit(None).cast(dtype)
        elif name in ("pickup_datetime", "dropoff_datetime"):
            exprs[name] = _as_timestamp(df, name)
        elif name in INTEGER_CODE_COLUMNS:
            exprs[name] = _as_double(df, name).try_cast("int")
        else:
            exprs[name] = _as_double(df, name)
    return df.withColumns(exprs)


def zero_cash_tips(df: DataFrame) -> DataFrame:
    """Cash tips are not recorded: set them to 0.0, even when NULL or
    negative. The total is left as it is."""
    return df.withColumn(
        "tip_amount",
        F.when(F.col("payment_type") == codes.CASH, F.lit(0.0)).otherwise(F.col("tip_amount")),
    )


def typed_trips(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalised, typed trips with cash tips zeroed; no row is dropped."""
    return zero_cash_tips(cast_trip_columns(normalize_trip_columns(bronze, keep)))


def _holds(cond: Column) -> Column:
    """A condition that is NULL counts as failed."""
    return F.coalesce(cond, F.lit(False))


# Conditions of each stage and rule, on typed trip columns. Each is true
# when the row passes; NULL inputs fail.


def time_order_ok() -> Column:
    return _holds(F.col("pickup_datetime") < F.col("dropoff_datetime"))


def keys_present(cols=KEY_COLUMNS) -> Column:
    present = F.lit(True)
    for k in cols:
        present = present & F.col(k).isNotNull()
    return present


def in_file_period() -> Column:
    """Pickup in the (year, month) of the file the row came in."""
    return _holds(in_period(F.col("pickup_datetime"), F.col("year").cast("int"), F.col("month").cast("int")))


def distance_ok(lo: float = DISTANCE_RANGE[0], hi: float = DISTANCE_RANGE[1]) -> Column:
    return _holds(F.col("trip_distance").between(lo, hi))


def non_negative(col: str) -> Column:
    return _holds(F.col(col) >= 0)


def passengers_ok(lo: int = PASSENGER_RANGE[0], hi: int = PASSENGER_RANGE[1]) -> Column:
    """lo..hi riders, or none at all on a no-charge trip."""
    passengers = F.col("passenger_count")
    return _holds(passengers.between(lo, hi) | ((passengers == 0) & (F.col("payment_type") == codes.NO_CHARGE)))


def payment_code_ok() -> Column:
    return _holds(F.col("payment_type").between(1, 6))


def not_dispute() -> Column:
    return _holds(F.col("payment_type") != codes.DISPUTE)


def rate_code_ok() -> Column:
    return _holds(F.col("rate_code").isin(*[float(k) for k in codes.RATE_CODE_LABELS]))


def duration_ok(lo: float = DURATION_RANGE[0], hi: float = DURATION_RANGE[1]) -> Column:
    return _holds(F.col("trip_duration_minutes").between(lo, hi))


def fare_within_bound() -> Column:
    """Needs the zone's stddev_fare and upper_bound (``attach_fare_bounds``)."""
    fare = F.col("fare_amount")
    return _holds(fare.isNotNull() & ((F.col("stddev_fare") == 0) | (fare <= F.col("upper_bound"))))


def with_duration(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "trip_duration_minutes", trip_duration_minutes(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    )


def judge_trips(typed: DataFrame) -> DataFrame:
    """Add the stage and rule flags (true = passes) and the duration.

    ``typed`` carries year and month strings of the period each row was
    filed under. The fare bound flag is added by ``attach_fare_bounds``.
    """
    return (
        with_duration(typed)
        .withColumns(
            {
                "ok_time_order": time_order_ok(),
                "ok_null_keys": keys_present(),
                "ok_period": in_file_period(),
                "ok_distance": distance_ok(),
                "ok_negative_fare": non_negative("fare_amount"),
                "ok_negative_tip": non_negative("tip_amount"),
                "ok_negative_total": non_negative("total_amount"),
                "ok_passengers": passengers_ok(),
                "ok_payment_code": payment_code_ok(),
                "ok_dispute": not_dispute(),
                "ok_rate_code": rate_code_ok(),
                "ok_duration": duration_ok(),
            }
        )
        .withColumn("ok_base", F.col("ok_time_order") & F.col("ok_null_keys") & F.col("ok_period"))
    )


# The same rules as single-purpose filters over typed trips, for jobs that
# apply them one at a time.


def filter_time_order(df: DataFrame) -> DataFrame:
    return df.where(time_order_ok())


def drop_null_keys(df: DataFrame, cols=KEY_COLUMNS) -> DataFrame:
    return df.where(keys_present(cols))


def filter_period(df: DataFrame) -> DataFrame:
    return df.where(in_file_period())


def filter_distance(df: DataFrame, lo: float = DISTANCE_RANGE[0], hi: float = DISTANCE_RANGE[1]) -> DataFrame:
    return df.where(distance_ok(lo, hi))


def filter_non_negative(df: DataFrame, cols=("fare_amount", "tip_amount", "total_amount")) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & non_negative(c)
    return df.where(cond)


def filter_passengers(df: DataFrame, lo: int = PASSENGER_RANGE[0], hi: int = PASSENGER_RANGE[1]) -> DataFrame:
    return df.where(passengers_ok(lo, hi))


def filter_payment_type(df: DataFrame) -> DataFrame:
    return df.where(payment_code_ok() & not_dispute())


def filter_rate_code(df: DataFrame) -> DataFrame:
    return df.where(rate_code_ok())


def filter_duration(df: DataFrame, lo: float = DURATION_RANGE[0], hi: float = DURATION_RANGE[1]) -> DataFrame:
    if "trip_duration_minutes" not in df.columns:
        df = with_duration(df)
    return df.where(duration_ok(lo, hi))


def filter_fare_outliers(df: DataFrame) -> DataFrame:
    """Rows at or below their zone's fare bound (after ``attach_fare_bounds``)."""
    return df.where(fare_within_bound())


def filter_unmapped(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNotNull())


def zone_fare_bounds(judged: DataFrame, sigmas: float = FARE_BOUND_SIGMAS) -> DataFrame:
    """Fare statistics per period and pickup zone over rows that pass the
    time-order, key and period stages, whatever later rules they break.

    This is a grouped aggregate with map-side partial aggregation, so a
    zone holding a large share of all trips never lands in one task; the
    result has one row per (period, zone).
    """
    return (
        judged.where(F.col("ok_base"))
        .groupBy("year", "month", "pickup_location_id")
        .agg(
            F.count("fare_amount").alias("fares"),
            F.avg("fare_amount").alias("mean_fare"),
            F.stddev_samp("fare_amount").alias("stddev_fare"),
            F.min("fare_amount").alias("lowest_fare"),
        )
        .withColumn("upper_bound", F.col("mean_fare") + F.lit(sigmas) * F.col("stddev_fare"))
    )


def attach_fare_bounds(judged: DataFrame, bounds: DataFrame | None = None, one_month: bool = False) -> DataFrame:
    """Join each row to its zone's bound and add the fare-bound flag.

    A zone whose deviation is 0 keeps its rows (all its fares equal the
    mean); a zone with a single fare has no bound and drops it. The bounds of
    ``one_month`` are one row for each zone, which needs no count.
    """
    if bounds is None:
        bounds = zone_fare_bounds(judged)
    lookup = bounds.select("year", "month", "pickup_location_id", "stddev_fare", "upper_bound")
    lookup = bounded_broadcast(lookup) if one_month else checked_broadcast(lookup)
    joined = judged.join(lookup, ["year", "month", "pickup_location_id"], "left")
    return joined.withColumn("ok_fare_bound", fare_within_bound())


def all_rules_pass() -> Column:
    cond = F.col("ok_base")
    for rule in RULES:
        cond = cond & F.col(f"ok_{rule}")
    return cond


def derive_and_decode(kept: DataFrame) -> DataFrame:
    """Add pickup hour and date and replace codes by their labels; rows
    whose rate code has no label are dropped."""
    decoded = kept.withColumns(
        {
            "pickup_hour": F.hour("pickup_datetime"),
            "pickup_date": F.to_date("pickup_datetime"),
            "rate_code": codes.rate_code_label(F.col("rate_code")),
            "payment_type": codes.payment_type_label(F.col("payment_type")),
        }
    )
    return filter_unmapped(decoded, "rate_code")


def silver_rows(bronze: DataFrame, extra_columns: tuple[str, ...] = (), one_month: bool = False) -> DataFrame:
    """The whole bronze-to-silver chain for bronze rows of any periods, or of
    ``one_month``.

    Each row is judged in the period of the file it came in; zone fare
    statistics are computed per period, so months never mix. Output: the
    silver columns (plus ``extra_columns``) and the year and month strings
    of the period.
    """
    judged = attach_fare_bounds(judge_trips(typed_trips(bronze)), one_month=one_month)
    kept = derive_and_decode(judged.where(all_rules_pass()))
    cols = TYPED_NAMES + list(extra_columns) + [c for c in SILVER_COLUMNS if c not in TYPED_NAMES]
    return kept.select(*cols, "year", "month")
