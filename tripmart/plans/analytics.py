"""Fleet and calendar analytics over valid trips and the fact table.

Every query aggregates with partial (map-side) aggregation on a small key space (fleet,
month, hour, day, payment type...), so the shuffle after the deduplication carries at most a
few rows per key and task, and a hot key cannot overload one reducer. Windows run only on
already aggregated rows (at most a few hundred per partition), never on trip rows. Per-group
statistics that must be joined back to trips (z-scores) are aggregated first and joined as a
small side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.calendar import (
    day_period,
    hours_between,
    iso_weekday,
    minutes_between,
    round2,
    seconds_between,
)
from tripmart.operators.quality import fleet_frame
from tripmart.plans.layers import clean_rows, fleet_facts, revenue_by_month, trip_facts, union_all, with_pickup_month
from tripmart.plans.trips import optional, valid_feed, valid_trips, with_measures
from tripmart.sources.feeds import DEFAULT_PERIOD, FLEETS, METER_FLEETS, Period, period_rows, read_feed
from tripmart.sources.storage import work_root


def trip_count():
    return F.count(F.lit(1))


def _share(count_col: str, *partition: str):
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*partition))


# ---------------------------------------------------------------- volume and revenue

def fleet_monthly_summary(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Valid trips, paid trips and their mean amount per fleet and pickup month, all files."""
    parts = []
    for fleet in FLEETS:
        v = valid_feed(spark, data_dir, fleet, period)
        parts.append(
            v.select(
                "fleet",
                "pickup_month",
                optional(v, "total_amount", "double").alias("amount"),
                optional(v, "passenger_count", "int").alias("passengers"),
            )
        )
    df = union_all(parts)
    paid = (F.col("amount") > 0) & (F.col("passengers") > 0)
    return df.groupBy("fleet", "pickup_month").agg(
        trip_count().alias("trips"),
        F.count(F.when(paid, 1)).alias("paid_trips"),
        round2(F.avg(F.when(paid, F.col("amount")))).alias("avg_total_amount"),
    )


def monthly_distance(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Mean distance and amount per month of paid yellow trips, all files."""
    v = valid_feed(spark, data_dir, "yellow", period)
    paid = v.where((F.col("total_amount") > 0) & (F.col("passenger_count").try_cast("int") > 0))
    return paid.groupBy("pickup_month").agg(
        trip_count().alias("trips"),
        round2(F.avg("trip_distance")).alias("avg_trip_distance"),
        round2(F.avg("total_amount")).alias("avg_total_amount"),
    )


def hourly_revenue(spark: SparkSession, data_dir: str, month: int = 5, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Mean amount, mean passengers and revenue per pickup hour of one month's fact trips."""
    facts = trip_facts(spark, data_dir, period.only(month), publish=False).where(F.col("pickup_month") == month)
    return facts.groupBy("pickup_hour").agg(
        trip_count().alias("total_trips"),
        round2(F.avg("total_amount")).alias("avg_total_amount"),
        round2(F.avg("passenger_count")).alias("avg_passenger_count"),
        round2(F.sum("total_amount")).alias("revenue"),
    )


def hourly_passengers_by_fleet(
    spark: SparkSession, data_dir: str, month: int = 5, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """The hourly passenger mart split by fleet (only meter fleets carry passengers)."""
    facts = trip_facts(spark, data_dir, period.only(month), publish=False).where(F.col("pickup_month") == month)
    return facts.groupBy("fleet", "pickup_hour").agg(
        round2(F.avg("passenger_count")).alias("avg_passenger_count"), trip_count().alias("total_trips")
    )


def day_period_summary(spark: SparkSession, data_dir: str, month: int = 5, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """One month's fact trips per fleet and day period: trips, mean passengers and amount."""
    facts = trip_facts(spark, data_dir, period.only(month), publish=False).where(F.col("pickup_month") == month)
    return facts.groupBy("fleet", day_period("pickup_hour").alias("day_period")).agg(
        trip_count().alias("trips"),
        round2(F.avg("passenger_count")).alias("avg_passenger_count"),
        round2(F.avg("total_amount")).alias("avg_total_amount"),
    )


def vendor_monthly_revenue(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The yellow monthly revenue mart split by vendor."""
    facts = fleet_facts(spark, data_dir, "yellow", period)
    return facts.groupBy("vendor_id", "pickup_month").agg(
        round2(F.avg("total_amount")).alias("avg_total_amount"), trip_count().alias("total_trips")
    )


def month_over_month_revenue(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Yellow monthly average beside the previous calendar month's, with the change in percent.
    The previous month comes from a window over the mart (one row per month), so the feed is
    scanned once."""
    mart = revenue_by_month(fleet_facts(spark, data_dir, "yellow", period))
    by_month = Window.orderBy("pickup_month")
    prev_month = F.lag("pickup_month").over(by_month)
    prev_avg = F.lag("avg_total_amount").over(by_month)
    out = mart.select(
        "pickup_month",
        "avg_total_amount",
        "total_trips",
        F.when(prev_month == F.col("pickup_month") - 1, prev_avg).alias("prev_avg_total_amount"),
    )
    prev_c = F.col("prev_avg_total_amount")
    change = F.when(prev_c.isNull() | (prev_c == 0), F.lit(None).cast("double")).otherwise(
        round2(F.lit(100.0) * (F.col("avg_total_amount") - prev_c) / prev_c)
    )
    return out.withColumn("change_pct", change).orderBy("pickup_month")


def cumulative_daily_revenue(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Daily yellow fact revenue with its month-to-date running total."""
    facts = fleet_facts(spark, data_dir, "yellow", period)
    daily = facts.groupBy(F.to_date("pickup_ts").alias("trip_date"), "pickup_month").agg(
        trip_count().alias("trips"), F.sum("total_amount").alias("raw_revenue")
    )
    mtd = Window.partitionBy("pickup_month").orderBy("trip_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "trip_date",
        "pickup_month",
        "trips",
        round2("raw_revenue").alias("revenue"),
        round2(F.sum("raw_revenue").over(mtd)).alias("mtd_revenue"),
    )


def excluded_paid_trips(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Paid yellow clean trips that the revenue mart leaves out for lack of passengers."""
    raw = period_rows(read_feed(spark, data_dir, "yellow"), "yellow", period)
    clean = with_pickup_month(clean_rows(raw, "yellow", period))
    paid = clean.where(F.col("total_amount") > 0)
    pax = F.col("passenger_count")
    excluded = pax.isNull() | (pax <= 0)
    out = paid.groupBy("pickup_month").agg(
        F.count(F.when(excluded, 1)).alias("excluded_trips"),
        F.count(F.when(pax.isNull(), 1)).alias("null_passenger_trips"),
        round2(F.sum(F.when(excluded, F.col("total_amount")))).alias("excluded_revenue"),
        F.count(F.when(pax > 0, 1)).alias("included_trips"),
    )
    return out.where(F.col("excluded_trips") > 0)


def amount_outliers(spark: SparkSession, data_dir: str, threshold: float = 4.0, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Yellow fact trips whose amount lies more than ``threshold`` standard deviations from
    its month's mean. The facts are checkpointed once (two passes read them: the month
    statistics, then the scoring), and the statistics are joined back as a small side."""
    work_root(spark)
    facts = fleet_facts(spark, data_dir, "yellow", period).checkpoint()
    stats = facts.groupBy("pickup_month").agg(
        F.avg("total_amount").alias("month_mean"), F.stddev_pop("total_amount").alias("month_stddev")
    )
    joined = facts.join(stats, "pickup_month")
    z = (F.col("total_amount") - F.col("month_mean")) / F.col("month_stddev")
    scored = joined.where(F.col("month_stddev") > 0).withColumn("z_score", z)
    return scored.where((F.abs("z_score") > threshold) & ~F.isnan("z_score")).select(
        "pickup_month",
        "vendor_id",
        "pickup_ts",
        "dropoff_ts",
        "passenger_count",
        "total_amount",
        "month_mean",
        "month_stddev",
        "z_score",
    )


# ---------------------------------------------------------------- calendar profiles

def weekday_hour_trips(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Valid trips per fleet, ISO day of week and pickup hour, with the share of the fleet."""
    trips = valid_trips(spark, data_dir, FLEETS, period)
    counts = trips.groupBy(
        "fleet", iso_weekday("pickup_ts").alias("day_of_week"), F.hour("pickup_ts").alias("pickup_hour")
    ).agg(trip_count().alias("trips"))
    return counts.withColumn("share", _share("trips", "fleet"))


def daily_trips_moving_average(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Daily valid trips per fleet with a seven-day trailing mean; every date is present."""
    trips = valid_trips(spark, data_dir, FLEETS, period)
    counts = trips.groupBy("fleet", F.to_date("pickup_ts").alias("trip_date")).agg(trip_count().alias("trips"))
    first = dt.date(period.year, period.first_month, 1)
    last = (
        dt.date(period.year + 1, 1, 1) if period.last_month == 12 else dt.date(period.year, period.last_month + 1, 1)
    ) - dt.timedelta(days=1)
    spine = fleet_frame(spark, FLEETS).select(
        "fleet",
        F.explode(
            F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))
        ).alias("trip_date"),
    )
    days = spine.join(counts, ["fleet", "trip_date"], "left").select(
        "fleet", "trip_date", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")
    )
    w = Window.partitionBy("fleet").orderBy("trip_date").rowsBetween(-6, 0)
    return days.withColumn("trips_7d_avg", F.avg("trips").over(w))


def fleet_month_rollup(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Valid trips per fleet and month, with fleet subtotals and a grand total."""
    trips = valid_trips(spark, data_dir, FLEETS, period)
    rolled = trips.rollup("fleet", "pickup_month").agg(
        trip_count().alias("trips"), F.grouping("fleet").alias("g_fleet"), F.grouping("pickup_month").alias("g_month")
    )
    return rolled.select(
        (F.lit(2) - F.col("g_fleet") - F.col("g_month")).cast("int").alias("level"), "fleet", "pickup_month", "trips"
    )


def fleet_month_pivot(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Valid trips per month with one column per fleet, a total and the yellow share."""
    trips = valid_trips(spark, data_dir, FLEETS, period)
    pivoted = trips.groupBy("pickup_month").pivot("fleet", list(FLEETS)).agg(trip_count())
    filled = pivoted.select("pickup_month", *[F.coalesce(F.col(f), F.lit(0)).cast("bigint").alias(f) for f in FLEETS])
    total = sum((F.col(f) for f in FLEETS[1:]), F.col(FLEETS[0]))
    return filled.withColumn("total", total).withColumn(
        "yellow_share_pct", round2(F.lit(100.0) * F.col("yellow") / F.col("total"))
    )


def peak_hour_per_month(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The busiest pickup hour of each fleet and month (earliest on ties) and its share."""
    trips = valid_trips(spark, data_dir, FLEETS, period)
    hourly = trips.groupBy("fleet", "pickup_month", F.hour("pickup_ts").alias("pickup_hour")).agg(trip_count().alias("n"))
    part = Window.partitionBy("fleet", "pickup_month")
    ranked = hourly.withColumn("rk", F.row_number().over(part.orderBy(F.desc("n"), "pickup_hour"))).withColumn(
        "month_trips", F.sum("n").over(part)
    )
    return ranked.where(F.col("rk") == 1).select(
        "fleet",
        "pickup_month",
        F.col("pickup_hour").alias("peak_hour"),
        F.col("n").alias("peak_trips"),
        "month_trips",
        (F.col("n") / F.col("month_trips")).alias("peak_share"),
    )


def trip_duration_stats(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Duration distribution in minutes per fleet and month: mean, exact median and 95th
    percentile (linear interpolation), maximum. The exact percentile keeps one counter per
    distinct duration, so its memory is bounded by distinct values, not rows."""
    trips = valid_trips(spark, data_dir, FLEETS, period).withColumn(
        "minutes", minutes_between("pickup_ts", "dropoff_ts")
    )
    agg = trips.groupBy("fleet", "pickup_month").agg(
        trip_count().alias("trips"),
        F.avg("minutes").alias("avg_minutes"),
        F.percentile("minutes", [0.5, 0.95]).alias("p"),
        F.max("minutes").alias("max_minutes"),
    )
    return agg.select(
        "fleet",
        "pickup_month",
        "trips",
        "avg_minutes",
        F.col("p")[0].alias("p50_minutes"),
        F.col("p")[1].alias("p95_minutes"),
        "max_minutes",
    )


def fare_percentiles_by_month(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Exact quartiles and 95th percentile of the yellow fact amount per month."""
    facts = fleet_facts(spark, data_dir, "yellow", period)
    agg = facts.groupBy("pickup_month").agg(
        trip_count().alias("trips"), F.percentile("total_amount", [0.25, 0.5, 0.75, 0.95]).alias("p")
    )
    return agg.select(
        "pickup_month",
        "trips",
        *[F.col("p")[i].alias(f"p{q}_total_amount") for i, q in enumerate((25, 50, 75, 95))],
    )


# ---------------------------------------------------------------- meter economics

def surcharge_totals(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Monthly congestion, airport-fee and toll totals of the meter fleets (refunds negative)."""
    parts = []
    for fleet in METER_FLEETS:
        v = valid_feed(spark, data_dir, fleet, period)
        parts.append(
            v.select(
                "fleet",
                "pickup_month",
                optional(v, "congestion_surcharge", "double").alias("congestion"),
                optional(v, "Airport_fee", "double").alias("airport_fee"),
                optional(v, "tolls_amount", "double").alias("tolls"),
            )
        )
    return union_all(parts).groupBy("fleet", "pickup_month").agg(
        trip_count().alias("trips"),
        round2(F.sum("congestion")).alias("congestion_total"),
        round2(F.sum("airport_fee")).alias("airport_fee_total"),
        round2(F.sum("tolls")).alias("tolls_total"),
    )


def refund_report(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Refunded meter trips per fleet, month and payment type, with the amount given back."""
    parts = []
    for fleet in METER_FLEETS:
        v = valid_feed(spark, data_dir, fleet, period)
        parts.append(
            v.where(F.col("total_amount") < 0).select(
                "fleet",
                "pickup_month",
                optional(v, "payment_type", "double").alias("payment_type"),
                F.col("total_amount"),
            )
        )
    return union_all(parts).groupBy("fleet", "pickup_month", "payment_type").agg(
        trip_count().alias("refunds"), round2(F.sum(-F.col("total_amount"))).alias("refunded_amount")
    )


def tip_rate_by_payment(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Yellow tipping per month and payment type: tipped trips and mean tip percent of fare."""
    v = valid_feed(spark, data_dir, "yellow", period).where(F.col("fare_amount") > 0)
    return v.groupBy("pickup_month", "payment_type").agg(
        trip_count().alias("trips"),
        F.count(F.when(F.col("tip_amount") > 0, 1)).alias("tipped_trips"),
        round2(F.avg(F.lit(100.0) * F.col("tip_amount") / F.col("fare_amount"))).alias("avg_tip_pct"),
    )


DISTANCE_BANDS: tuple[tuple[str, float, float | None], ...] = (
    ("0-1", 0.0, 1.0),
    ("1-2", 1.0, 2.0),
    ("2-5", 2.0, 5.0),
    ("5-10", 5.0, 10.0),
    ("10-20", 10.0, 20.0),
    ("20+", 20.0, None),
)


def distance_band(distance, bands=DISTANCE_BANDS):
    expr = None
    for name, lo, hi in bands:
        cond = distance >= lo if hi is None else (distance >= lo) & (distance < hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def distance_band_fares(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Paid yellow trips by distance band: volume, mean amount and fare per mile."""
    v = valid_feed(spark, data_dir, "yellow", period).where(F.col("total_amount") > 0)
    banded = v.withColumn("distance_band", distance_band(F.col("trip_distance"))).where(
        F.col("distance_band").isNotNull()
    )
    agg = banded.groupBy("distance_band").agg(
        trip_count().alias("trips"),
        round2(F.avg("total_amount")).alias("avg_total_amount"),
        F.sum("fare_amount").alias("fare_sum"),
        F.sum("trip_distance").alias("distance_sum"),
    )
    return agg.select(
        "distance_band",
        "trips",
        "avg_total_amount",
        F.when(F.col("distance_sum") != 0, F.col("fare_sum") / F.col("distance_sum")).alias("fare_per_mile"),
    )


def fare_per_mile_by_hour(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Metered fare per mile and mean speed per pickup hour for standard-rate yellow trips."""
    v = valid_feed(spark, data_dir, "yellow", period).where(
        (F.col("RatecodeID") == 1) & (F.col("trip_distance") > 0) & (F.col("fare_amount") > 0)
    )
    agg = v.groupBy(F.hour("pickup_ts").alias("pickup_hour")).agg(
        trip_count().alias("trips"),
        F.sum("fare_amount").alias("fare_sum"),
        F.sum("trip_distance").alias("distance_sum"),
        F.sum(hours_between("pickup_ts", "dropoff_ts")).alias("hours_sum"),
    )
    return agg.select(
        "pickup_hour",
        "trips",
        (F.col("fare_sum") / F.col("distance_sum")).alias("fare_per_mile"),
        (F.col("distance_sum") / F.col("hours_sum")).alias("avg_mph"),
    )


def implausible_trips(
    spark: SparkSession,
    data_dir: str,
    max_mph: float = 100.0,
    max_miles: float = 500.0,
    max_hours: float = 24.0,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Valid meter trips that are too fast, too far or too long, with the first such reason."""
    parts = [with_measures(valid_feed(spark, data_dir, f, period)) for f in METER_FLEETS]
    trips = union_all(parts).withColumn("hours", hours_between("pickup_ts", "dropoff_ts"))
    trips = trips.withColumn("mph", F.col("trip_distance") / F.col("hours"))
    reason = (
        F.when(F.col("mph") > max_mph, "too_fast")
        .when(F.col("trip_distance") > max_miles, "too_far")
        .when(F.col("hours") > max_hours, "too_long")
    )
    return (
        trips.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "fleet",
            "vendor_id",
            "pickup_ts",
            "dropoff_ts",
            "pu_location_id",
            "trip_distance",
            "total_amount",
            "mph",
            "reason",
        )
    )


# ---------------------------------------------------------------- for-hire fleets

def hvfhs_license_monthly(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Monthly economics of each high-volume licence."""
    v = valid_feed(spark, data_dir, "fhvhv", period)
    paid = F.sum(F.col("base_passenger_fare") + F.col("tips"))

    def share(cond):
        return F.avg(F.when(cond, 1.0).otherwise(0.0))

    agg = v.groupBy("hvfhs_license_num", "pickup_month").agg(
        trip_count().alias("trips"),
        round2(F.avg("base_passenger_fare")).alias("avg_base_fare"),
        F.sum("driver_pay").alias("pay_sum"),
        paid.alias("paid_sum"),
        share(F.col("tips") > 0).alias("tipped_share"),
        share(F.col("shared_request_flag") == "Y").alias("shared_request_share"),
        share(F.col("wav_request_flag") == "Y").alias("wav_request_share"),
    )
    return agg.select(
        "hvfhs_license_num",
        "pickup_month",
        "trips",
        "avg_base_fare",
        F.when(F.col("paid_sum") != 0, F.col("pay_sum") / F.col("paid_sum")).alias("driver_pay_share"),
        "tipped_share",
        "shared_request_share",
        "wav_request_share",
    )


def hvfhs_wait_times(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Wait from request to pickup per licence and pickup hour: mean, exact median and p90."""
    v = valid_feed(spark, data_dir, "fhvhv", period).withColumn(
        "wait", seconds_between("request_datetime", "pickup_ts") / F.lit(60.0)
    )
    agg = v.groupBy("hvfhs_license_num", F.hour("pickup_ts").alias("pickup_hour")).agg(
        trip_count().alias("trips"),
        F.avg("wait").alias("avg_wait_minutes"),
        F.percentile("wait", [0.5, 0.9]).alias("p"),
        F.avg(F.when(F.col("on_scene_datetime").isNotNull(), 1.0).otherwise(0.0)).alias("on_scene_share"),
    )
    return agg.select(
        "hvfhs_license_num",
        "pickup_hour",
        "trips",
        "avg_wait_minutes",
        F.col("p")[0].alias("p50_wait_minutes"),
        F.col("p")[1].alias("p90_wait_minutes"),
        "on_scene_share",
    )


def normalise_base_codes(df: DataFrame) -> DataFrame:
    """Trim blanks and upper-case the base codes, so case and blanks do not matter."""
    out = df
    for name in ("dispatching_base_num", "Affiliated_base_number"):
        if name in df.columns:
            out = out.withColumn(name, F.upper(F.trim(F.col(name))))
    return out


def base_monthly_trips(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Monthly trips per normalised for-hire base, with shared and other-affiliation trips and
    the base's rank in the month (most trips first, ties to the smaller code)."""
    v = valid_feed(spark, data_dir, "fhv", period, normalise=normalise_base_codes)
    base = F.col("dispatching_base_num")
    aff = F.col("Affiliated_base_number")
    agg = v.groupBy("dispatching_base_num", "pickup_month").agg(
        trip_count().alias("trips"),
        F.count(F.when(F.col("SR_Flag") == 1, 1)).alias("shared_trips"),
        F.count(F.when(aff.isNotNull() & (aff != base), 1)).alias("other_affiliation"),
    )
    w = Window.partitionBy("pickup_month").orderBy(F.desc("trips"), "dispatching_base_num")
    return agg.withColumn("rank", F.row_number().over(w))
