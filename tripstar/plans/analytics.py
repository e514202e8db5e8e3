"""Analyses over the star schema and over silver trips.

Star analyses aggregate the fact by its foreign keys first and join the
small aggregate to the dimension afterwards, so no join ever touches the
full fact. Silver analyses are grouped aggregates with partial aggregation
before the shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.timeparts import whole_seconds


def _trips():
    return F.count(F.lit(1)).alias("trips")


def _revenue():
    return F.sum("total_amount").alias("revenue")


def peak_hours(star: dict[str, DataFrame]) -> DataFrame:
    """Trips, revenue and demand rank (1, 1, 3 on ties) per pickup hour."""
    by_time = star["fact_trips"].groupBy("time_id").agg(_trips(), _revenue())
    hours = by_time.join(star["dim_time"], "time_id").groupBy("pickup_hour").agg(
        F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue")
    )
    rank = F.rank().over(Window.orderBy(F.col("trips").desc()))
    return hours.select(
        F.col("pickup_hour").cast("int"), "trips", "revenue", rank.cast("int").alias("demand_rank")
    )


def seasonal_trends(star: dict[str, DataFrame]) -> DataFrame:
    """Trips, revenue and trips per observed day by year, quarter, month and
    weekday (Sunday 1)."""
    by_date = star["fact_trips"].groupBy("date_id").agg(_trips(), _revenue())
    dated = by_date.join(star["dim_date"], "date_id")
    return (
        dated.groupBy("year", "quarter", "month", "day_of_week")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("revenue").alias("revenue"),
            F.countDistinct("pickup_date").alias("days"),
        )
        .withColumn("trips_per_day", F.col("trips") / F.col("days"))
    )


def popular_zones(star: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """The n busiest pickup zones (ties by zone id) with dropoffs and flag."""
    fact = star["fact_trips"]
    pickups = fact.groupBy(F.col("pickup_location_id").alias("location_id")).agg(F.count(F.lit(1)).alias("pickups"))
    dropoffs = fact.groupBy(F.col("dropoff_location_id").alias("location_id")).agg(
        F.count(F.lit(1)).alias("dropoffs")
    )
    top = pickups.orderBy(F.col("pickups").desc(), F.col("location_id").asc()).limit(n)
    ranked = top.withColumn(
        "zone_rank",
        F.row_number().over(Window.orderBy(F.col("pickups").desc(), F.col("location_id").asc())).cast("int"),
    )
    return (
        ranked.join(dropoffs, "location_id", "left")
        .join(star["dim_location"], "location_id", "left")
        .select(
            "zone_rank",
            F.col("location_id").cast("int"),
            "pickups",
            F.coalesce(F.col("dropoffs"), F.lit(0)).alias("dropoffs"),
            "is_airport",
        )
    )


def airport_trips(star: dict[str, DataFrame]) -> DataFrame:
    """Trips, revenue and mean distance by the airport flags of both ends."""
    by_pair = star["fact_trips"].groupBy("pickup_location_id", "dropoff_location_id").agg(
        _trips(), _revenue(), F.sum("trip_distance").alias("distance"), F.count("trip_distance").alias("n_distance")
    )
    loc = star["dim_location"]
    pu = loc.select(F.col("location_id").alias("pickup_location_id"), F.col("is_airport").alias("pickup_airport"))
    do = loc.select(F.col("location_id").alias("dropoff_location_id"), F.col("is_airport").alias("dropoff_airport"))
    return (
        by_pair.join(pu, "pickup_location_id", "left")
        .join(do, "dropoff_location_id", "left")
        .groupBy("pickup_airport", "dropoff_airport")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("revenue").alias("revenue"),
            (F.sum("distance") / F.sum("n_distance")).alias("avg_distance"),
        )
    )


def revenue_by_rate_code(star: dict[str, DataFrame]) -> DataFrame:
    """Trips, money totals and fare per mile for each rate label."""
    sums = star["fact_trips"].groupBy("rate_code_id").agg(
        _trips(),
        F.sum("fare_amount").alias("fare_total"),
        F.sum("tip_amount").alias("tip_total"),
        F.sum("tolls_amount").alias("tolls_total"),
        _revenue(),
        F.sum("trip_distance").alias("distance_total"),
    )
    return (
        sums.join(star["dim_rate_code"], "rate_code_id")
        .withColumn(
            "fare_per_mile",
            F.when(F.col("distance_total") != 0, F.col("fare_total") / F.col("distance_total")),
        )
        .select(
            "rate_code", "trips", "fare_total", "tip_total", "tolls_total", "revenue", "distance_total", "fare_per_mile"
        )
    )


def payment_behavior(star: dict[str, DataFrame]) -> DataFrame:
    """Trips, share of all trips, mean tip and revenue per payment label."""
    sums = star["fact_trips"].groupBy("payment_type_id").agg(
        _trips(), F.avg("tip_amount").alias("avg_tip"), _revenue()
    )
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy())
    return (
        sums.join(star["dim_payment_type"], "payment_type_id")
        .withColumn("trip_share", share)
        .select("payment_type", "trips", "trip_share", "avg_tip", "revenue", "is_cancellation")
    )


def cancellation_rate_by_zone(star: dict[str, DataFrame]) -> DataFrame:
    """Per pickup zone: trips, cancellations (no_charge), voided and rate."""
    by_zone_payment = star["fact_trips"].groupBy("pickup_location_id", "payment_type_id").agg(_trips())
    pay = star["dim_payment_type"]
    joined = by_zone_payment.join(pay, "payment_type_id", "left")
    return (
        joined.groupBy("pickup_location_id")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum(F.when(F.col("is_cancellation"), F.col("trips")).otherwise(0)).alias("cancellations"),
            F.sum(F.when(F.col("payment_type") == "voided", F.col("trips")).otherwise(0)).alias("voided"),
        )
        .withColumn("cancellation_rate", F.col("cancellations") / F.col("trips"))
    )


def _year_month(date_col: str = "pickup_date") -> list:
    return [F.year(date_col).alias("year"), F.month(date_col).alias("month")]


def monthly_summary(silver: DataFrame) -> DataFrame:
    """Trips, revenue and mean fare, distance, duration and passengers per
    pickup month."""
    return silver.groupBy(*_year_month()).agg(
        _trips(),
        _revenue(),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
        F.avg("passenger_count").alias("avg_passengers"),
    )


def daily_revenue(silver: DataFrame) -> DataFrame:
    """Trips and money totals per pickup date; dates without trips are absent."""
    return silver.groupBy("pickup_date").agg(
        _trips(),
        F.sum("fare_amount").alias("fare_total"),
        F.sum("tip_amount").alias("tip_total"),
        _revenue(),
    )


def hour_weekday_demand(silver: DataFrame) -> DataFrame:
    """Trips per (weekday, hour), also per observed day of that weekday.

    Trips are first counted per (date, hour), a table of at most 24 rows per
    date; the weekday's day count is taken over all hours of silver.
    """
    by_date_hour = silver.groupBy("pickup_date", "pickup_hour").agg(_trips())
    dated = by_date_hour.withColumn("day_of_week", F.dayofweek("pickup_date"))
    days = dated.groupBy("day_of_week").agg(F.countDistinct("pickup_date").alias("days"))
    return (
        dated.groupBy("day_of_week", "pickup_hour")
        .agg(F.sum("trips").alias("trips"))
        .join(days, "day_of_week")
        .select("day_of_week", "pickup_hour", "trips", (F.col("trips") / F.col("days")).alias("trips_per_day"))
    )


def zone_hour_demand(silver: DataFrame) -> DataFrame:
    """Trips, revenue and the hour's share of its zone's trips per (zone, hour).

    The share window runs over the aggregated table (at most 24 rows per
    zone), never over raw trips, so the busiest zone is no hot spot.
    """
    by_zone_hour = silver.groupBy("pickup_location_id", "pickup_hour").agg(_trips(), _revenue())
    zone_total = F.sum("trips").over(Window.partitionBy("pickup_location_id"))
    return by_zone_hour.withColumn("zone_share", F.col("trips") / zone_total)


def zone_first_seen(silver: DataFrame) -> DataFrame:
    """First and last date and number of active days of every zone, at
    either end of a trip."""
    ends = silver.select(
        F.explode(F.array("pickup_location_id", "dropoff_location_id")).alias("location_id"), "pickup_date"
    )
    zone_days = ends.distinct()
    return zone_days.groupBy("location_id").agg(
        F.min("pickup_date").alias("first_date"),
        F.max("pickup_date").alias("last_date"),
        F.count(F.lit(1)).alias("active_days"),
    )


def distinct_periods(silver: DataFrame) -> DataFrame:
    """The (year, month) pairs present in silver."""
    return silver.select(*_year_month()).distinct()


# Relative accuracy of the approximate percentiles: 1 / 10000 of the rank.
PERCENTILE_ACCURACY = 10000


def approx_median_fare_by_zone(silver: DataFrame) -> DataFrame:
    """Exact trip count and an approximate median fare per pickup zone.

    percentile_approx keeps a mergeable sketch per zone, built partially
    on each task, so the busiest zone costs no more than any other.
    """
    return silver.groupBy("pickup_location_id").agg(
        _trips(), F.percentile_approx("fare_amount", 0.5, PERCENTILE_ACCURACY).alias("median_fare")
    )


def approx_duration_percentiles_by_hour(silver: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile durations per pickup hour."""
    q = F.percentile_approx("trip_duration_minutes", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        silver.groupBy("pickup_hour")
        .agg(_trips(), q.alias("q"))
        .select("pickup_hour", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_distinct_zone_pairs_by_month(silver: DataFrame) -> DataFrame:
    """Trips and a HyperLogLog estimate of distinct (pickup, dropoff) pairs
    per pickup month (relative standard deviation 1%)."""
    pair = F.concat_ws("-", F.col("pickup_location_id").cast("string"), F.col("dropoff_location_id").cast("string"))
    return silver.groupBy(*_year_month()).agg(_trips(), F.approx_count_distinct(pair, 0.01).alias("approx_pairs"))


def top_zone_pairs(silver: DataFrame, n: int = 20) -> DataFrame:
    """The n busiest pickup-to-dropoff pairs with mean fare and duration."""
    order = [F.col("trips").desc(), F.col("pickup_location_id").asc(), F.col("dropoff_location_id").asc()]
    pairs = silver.groupBy("pickup_location_id", "dropoff_location_id").agg(
        _trips(),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
    )
    top = pairs.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("pair_rank"),
        "pickup_location_id",
        "dropoff_location_id",
        "trips",
        "avg_fare",
        "avg_duration_minutes",
    )


def zone_revenue_rank_by_month(silver: DataFrame, top: int = 5) -> DataFrame:
    """Per month, zones ranked by revenue in whole cents (ties share a rank);
    ranks <= top."""
    by_zone = silver.groupBy(*_year_month(), "pickup_location_id").agg(_trips(), _revenue())
    rank = F.rank().over(Window.partitionBy("year", "month").orderBy(F.round(F.col("revenue") * 100).desc()))
    return by_zone.withColumn("revenue_rank", rank.cast("int")).where(F.col("revenue_rank") <= top)


def card_tip_rate_by_hour(silver: DataFrame) -> DataFrame:
    """Card trips per hour: share tipped and mean tip as a fraction of fare."""
    card = silver.where(F.col("payment_type") == "credit_card")
    return card.groupBy("pickup_hour").agg(
        _trips(),
        F.avg((F.col("tip_amount") > 0).cast("double")).alias("tipped_share"),
        F.avg(F.when(F.col("fare_amount") > 0, F.col("tip_amount") / F.col("fare_amount"))).alias("avg_tip_fraction"),
    )


# Distance bands in miles: label, lower bound (inclusive), upper bound
# (exclusive, except the last which includes 100).
DISTANCE_BANDS = [
    ("0-1", 0.0, 1.0),
    ("1-2", 1.0, 2.0),
    ("2-5", 2.0, 5.0),
    ("5-10", 5.0, 10.0),
    ("10-20", 10.0, 20.0),
    ("20-100", 20.0, 100.0),
]


def distance_band(distance) -> F.Column:
    d = F.col(distance) if isinstance(distance, str) else distance
    expr = None
    for i, (label, lo, hi) in enumerate(DISTANCE_BANDS):
        last = i == len(DISTANCE_BANDS) - 1
        cond = (d >= lo) & ((d <= hi) if last else (d < hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def fare_per_mile_by_distance_band(silver: DataFrame) -> DataFrame:
    """Trips, mean fare and fare per mile per distance band."""
    return (
        silver.withColumn("distance_band", distance_band("trip_distance"))
        .where(F.col("distance_band").isNotNull())
        .groupBy("distance_band")
        .agg(
            _trips(),
            F.avg("fare_amount").alias("avg_fare"),
            F.sum("fare_amount").alias("fare_sum"),
            F.sum("trip_distance").alias("distance_sum"),
        )
        .select(
            "distance_band",
            "trips",
            "avg_fare",
            F.when(F.col("distance_sum") != 0, F.col("fare_sum") / F.col("distance_sum")).alias("fare_per_mile"),
        )
    )


def average_speed_by_hour(silver: DataFrame) -> DataFrame:
    """Miles, hours and average speed per pickup hour."""
    return (
        silver.groupBy("pickup_hour")
        .agg(
            _trips(),
            F.sum("trip_distance").alias("total_miles"),
            F.sum(F.col("trip_duration_minutes") / 60.0).alias("total_hours"),
        )
        .withColumn("avg_speed_mph", F.col("total_miles") / F.col("total_hours"))
    )


def passenger_count_mix(silver: DataFrame) -> DataFrame:
    """Trips per passenger count and month, with the share of the month."""
    counts = silver.groupBy(*_year_month(), "passenger_count").agg(_trips())
    month_total = F.sum("trips").over(Window.partitionBy("year", "month"))
    return counts.withColumn("month_share", F.col("trips") / month_total)


def revenue_rollup(silver: DataFrame) -> DataFrame:
    """Trips and revenue per (year, month, payment type) with subtotals per
    (year, month), per year and overall; level counts the grouped columns."""
    rolled = silver.select(*_year_month(), "payment_type", "total_amount").rollup("year", "month", "payment_type")
    level = F.lit(3) - (F.grouping("year") + F.grouping("month") + F.grouping("payment_type"))
    return rolled.agg(level.cast("int").alias("level"), _trips(), _revenue()).select(
        "level", "year", "month", "payment_type", "trips", "revenue"
    )


def month_over_month_growth(silver: DataFrame) -> DataFrame:
    """Monthly trips and revenue with the change against the previous
    calendar month (NULL when that month has no trips)."""
    monthly = silver.groupBy(*_year_month()).agg(_trips(), _revenue())
    index = F.col("year") * 12 + F.col("month")
    prev = monthly.select(
        (index + 1).alias("__idx"), F.col("trips").alias("__prev_trips")
    )
    joined = monthly.withColumn("__idx", index).join(prev, "__idx", "left")
    change = F.col("trips") - F.col("__prev_trips")
    return joined.select(
        "year",
        "month",
        "trips",
        "revenue",
        change.alias("trips_change"),
        (change / F.col("__prev_trips")).alias("trips_growth"),
    )


def rolling_7day_trips(silver: DataFrame) -> DataFrame:
    """Daily trips with the trailing seven-calendar-day total and average."""
    daily = silver.groupBy("pickup_date").agg(_trips())
    day_number = F.unix_date("pickup_date")
    window = Window.orderBy(day_number).rangeBetween(-6, 0)
    total = F.sum("trips").over(window)
    return daily.select("pickup_date", "trips", total.alias("trips_7d"), (total / 7.0).alias("avg_7d"))


def tip_rate_by_zone(silver: DataFrame) -> DataFrame:
    """Card trips per pickup zone: share tipped, mean tip and mean tip as a
    fraction of the fare (over trips with a positive fare)."""
    card = silver.where(F.col("payment_type") == "credit_card")
    return card.groupBy("pickup_location_id").agg(
        _trips(),
        F.avg((F.col("tip_amount") > 0).cast("double")).alias("tipped_share"),
        F.avg("tip_amount").alias("avg_tip"),
        F.avg(F.when(F.col("fare_amount") > 0, F.col("tip_amount") / F.col("fare_amount"))).alias("avg_tip_fraction"),
    )


def congestion_fee_impact(silver: DataFrame, fee_start: date) -> DataFrame:
    """Per pickup zone: trips per day, mean total and speed before and from the
    start of a congestion fee, and the share of later trips that paid it.

    Days are those on which any zone had a trip. A side without trips of the
    zone has 0 trips per day and NULL means.
    """
    after = F.col("pickup_date") >= F.lit(fee_start)
    columns = {"trips": [], "total": [], "speed": []}
    for name, side in (("before", ~after), ("after", after)):
        days = silver.where(side).agg(F.countDistinct("pickup_date")).scalar()
        hours = F.sum(F.when(side, F.col("trip_duration_minutes"))) / 60.0
        columns["trips"].append(F.coalesce(F.try_divide(F.count_if(side), days), F.lit(0.0)).alias(f"daily_trips_{name}"))
        columns["total"].append(F.avg(F.when(side, F.col("total_amount"))).alias(f"avg_total_{name}"))
        columns["speed"].append(F.try_divide(F.sum(F.when(side, F.col("trip_distance"))), hours).alias(f"speed_{name}"))
    charged = F.coalesce(F.col("cbd_congestion_fee") > 0, F.lit(False)).cast("double")
    return silver.groupBy("pickup_location_id").agg(
        *columns["trips"], *columns["total"], *columns["speed"], F.avg(F.when(after, charged)).alias("charged_share")
    )


def trips_in_progress(silver: DataFrame) -> DataFrame:
    """Per clock hour, the most trips under way at one instant and the minutes
    that trips spent in it.

    Each trip is cut at the full hours, so an hour needs no other hour's trips.
    Starts and ends at the same instant are summed before the running total, which
    leaves at most one row per instant of an hour to sort.
    """
    epoch, hour = F.lit("1970-01-01").cast("timestamp_ntz"), 3_600_000_000

    def micros(column: str) -> Column:
        fraction = (F.extract(F.lit("SECOND"), F.col(column)) * 1_000_000).cast("long") % 1_000_000
        return whole_seconds(F.col(column)) * 1_000_000 + fraction

    trips = silver.select(micros("pickup_datetime").alias("start"), micros("dropoff_datetime").alias("end"))
    hours = F.sequence(F.floor(F.col("start") / hour), F.floor((F.col("end") - 1) / hour))
    cut = trips.withColumn("hour", F.explode(hours)).select(
        "hour", F.greatest("start", F.col("hour") * hour).alias("start"), F.least("end", (F.col("hour") + 1) * hour).alias("end")
    )
    ends = F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
    ))
    changes = cut.select("hour", ends.alias("e")).groupBy("hour", "e.at").agg(
        F.sum("e.change").alias("change"), F.sum(-F.col("e.change") * (F.col("e.at") - F.col("hour") * hour)).alias("time")
    )
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    return changes.withColumn("running", running).groupBy("hour").agg(
        F.max("running").alias("peak_in_progress"), (F.sum("time") / 60_000_000).alias("trip_minutes")
    ).select((epoch + F.make_dt_interval(hours=F.col("hour").cast("int"))).alias("window_start"), "peak_in_progress", "trip_minutes")
