"""Zone analytics: pickups, routes and boroughs, joined to the zone lookup.

Trips are first aggregated to their zone ids (a key space bounded by the lookup, a few
hundred ids, or ~70k id pairs per month), and only those aggregates are joined to the
lookup. The join sides are therefore small on both ends; Spark's planner broadcasts the
lookup when its measured size is under the broadcast threshold and falls back to a
shuffle join otherwise, so no size is assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.calendar import hour_start
from tripmart.operators.quality import fleet_frame, ntz_literal
from tripmart.plans.trips import PreparedTrips, valid_trips
from tripmart.sources.feeds import DEFAULT_PERIOD, FLEETS, Period, read_feed, read_zones, zone_columns
from tripmart.sources.storage import work_root

AIRPORT_SERVICE_ZONE = "Airports"
# Lookup ids of the unknown (264) and outside (265) areas.
UNKNOWN_ZONE_IDS: tuple[int, ...] = (264, 265)


def _count():
    return F.count(F.lit(1))


def routed_trips(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Valid trips of all fleets that carry both zone ids."""
    return valid_trips(spark, data_dir, FLEETS, period).where(
        F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull()
    )


def zone_pickups_monthly(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Valid pickups per zone and month over all fleets, with the zone's borough and name."""
    trips = valid_trips(spark, data_dir, FLEETS, period).where(F.col("pu_location_id").isNotNull())
    counts = trips.groupBy(F.col("pu_location_id").alias("location_id"), "pickup_month").agg(_count().alias("trips"))
    zones = read_zones(spark, data_dir).select("location_id", "borough", "zone")
    return counts.join(zones, "location_id", "left").select("location_id", "borough", "zone", "pickup_month", "trips")


def top_pickup_zones_per_borough(
    spark: SparkSession, data_dir: str, month: int = 5, top: int = 5, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """The busiest pickup zones of each borough in one month (a top-k report)."""
    # A prepared layer holds the whole period, in partitions by month.
    within = period if isinstance(data_dir, PreparedTrips) else period.only(month)
    trips = valid_trips(spark, data_dir, FLEETS, within).where(
        (F.col("pickup_month") == month) & F.col("pu_location_id").isNotNull()
    )
    counts = trips.groupBy(F.col("pu_location_id").alias("location_id")).agg(_count().alias("trips"))
    zones = read_zones(spark, data_dir).where(F.col("borough").isNotNull()).select("location_id", "borough", "zone")
    joined = counts.join(zones, "location_id")
    w = Window.partitionBy("borough").orderBy(F.desc("trips"), "location_id")
    ranked = joined.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("borough", "rank", "location_id", F.trim("zone").alias("zone"), "trips")


def _borough_of(zones: DataFrame, prefix: str) -> DataFrame:
    return zones.select(
        F.col("location_id").alias(f"{prefix}_location_id"), F.col("borough").alias(f"{prefix}_borough_raw")
    )


def borough_flow_matrix(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Trips between pickup and drop-off boroughs per fleet, with the fleet's share."""
    pairs = routed_trips(spark, data_dir, period).groupBy("fleet", "pu_location_id", "do_location_id").agg(
        _count().alias("n")
    )
    zones = read_zones(spark, data_dir)
    joined = pairs.join(_borough_of(zones, "pu"), "pu_location_id", "left").join(
        _borough_of(zones, "do"), "do_location_id", "left"
    )
    flows = joined.groupBy(
        "fleet",
        F.coalesce("pu_borough_raw", F.lit("Unknown")).alias("pickup_borough"),
        F.coalesce("do_borough_raw", F.lit("Unknown")).alias("dropoff_borough"),
    ).agg(F.sum("n").alias("trips"))
    return flows.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy("fleet")))


def airport_trip_share(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Share of each fleet's monthly trips that start or end at an airport zone."""
    trips = valid_trips(spark, data_dir, FLEETS, period)
    pairs = trips.groupBy("fleet", "pickup_month", "pu_location_id", "do_location_id").agg(_count().alias("n"))
    airports = read_zones(spark, data_dir).where(F.col("service_zone") == AIRPORT_SERVICE_ZONE).select("location_id")
    pu_air = airports.select(F.col("location_id").alias("pu_location_id"), F.lit(True).alias("pu_air"))
    do_air = airports.select(F.col("location_id").alias("do_location_id"), F.lit(True).alias("do_air"))
    flagged = pairs.join(pu_air, "pu_location_id", "left").join(do_air, "do_location_id", "left")
    is_air = F.coalesce("pu_air", F.lit(False)) | F.coalesce("do_air", F.lit(False))
    agg = flagged.groupBy("fleet", "pickup_month").agg(
        F.sum("n").alias("trips"), F.sum(F.when(is_air, F.col("n")).otherwise(0)).alias("airport_trips")
    )
    return agg.withColumn("airport_share", F.col("airport_trips") / F.col("trips"))


def top_routes_monthly(spark: SparkSession, data_dir: str, top: int = 10, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The busiest zone pairs of each month over all fleets (a top-k report)."""
    pairs = routed_trips(spark, data_dir, period).groupBy("pickup_month", "pu_location_id", "do_location_id").agg(
        _count().alias("trips")
    )
    w = Window.partitionBy("pickup_month").orderBy(F.desc("trips"), "pu_location_id", "do_location_id")
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("pickup_month", "rank", "pu_location_id", "do_location_id", "trips")
    )


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, relative_sd: float = 0.01, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Exact trips and a HyperLogLog++ estimate of distinct zone pairs per fleet and month.
    The sketch is a fixed-size register array per group, merged map-side, so the cost does
    not grow with the number of distinct pairs."""
    trips = routed_trips(spark, data_dir, period)
    return trips.groupBy("fleet", "pickup_month").agg(
        _count().alias("trips"),
        F.approx_count_distinct(F.struct("pu_location_id", "do_location_id"), relative_sd).alias("approx_routes"),
    )


def approx_heavy_routes(
    spark: SparkSession, data_dir: str, min_share: float = 0.002, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Zone pairs carrying at least ``min_share`` of their month's trips, with their counts.

    The pair key space is bounded by the zone lookup, so per-pair counts are computed exactly
    with map-side combined aggregation (one small shuffle), which is as cheap as a sketch
    here and leaves no estimation error."""
    pairs = routed_trips(spark, data_dir, period).groupBy("pickup_month", "pu_location_id", "do_location_id").agg(
        _count().alias("est_trips")
    )
    # The month total is a window over the pair counts (bounded per month), not a self-join,
    # so the feeds are scanned once.
    months = Window.partitionBy("pickup_month")
    with_total = pairs.withColumn("month_trips", F.sum("est_trips").over(months))
    return with_total.where(F.col("est_trips") >= F.lit(min_share) * F.col("month_trips")).select(
        "pickup_month", "pu_location_id", "do_location_id", "month_trips", "est_trips"
    )


def zone_id_quality(spark: SparkSession, data_dir: str, fleets: tuple[str, ...] = FLEETS) -> DataFrame:
    """Missing, unknown, unlisted and fractional zone ids per fleet over all raw rows.

    Rows are first collapsed to their distinct (pickup id, drop-off id) values with a count,
    then checked against the lookup, so the lookup join sees a bounded number of rows."""
    listed = read_zones(spark, data_dir).select(F.col("location_id").cast("double").alias("zid")).distinct()
    parts = []
    for fleet in fleets:
        raw = read_feed(spark, data_dir, fleet)
        pu_name, do_name = zone_columns(raw)
        pu = F.col(pu_name).cast("double") if pu_name else F.lit(None).cast("double")
        do = F.col(do_name).cast("double") if do_name else F.lit(None).cast("double")
        pairs = raw.groupBy(pu.alias("pu"), do.alias("do")).agg(_count().alias("n"))
        pairs = pairs.join(
            listed.select(F.col("zid").alias("pu"), F.lit(True).alias("pu_listed")), "pu", "left"
        ).join(listed.select(F.col("zid").alias("do"), F.lit(True).alias("do_listed")), "do", "left")

        def rows_where(cond):
            return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

        frac = F.coalesce(F.col("pu") % 1 != 0, F.lit(False)) | F.coalesce(F.col("do") % 1 != 0, F.lit(False))
        parts.append(
            pairs.agg(
                rows_where(F.lit(True)).alias("rows"),
                rows_where(F.col("pu").isNull()).alias("pu_null"),
                rows_where(F.col("do").isNull()).alias("do_null"),
                rows_where(F.col("pu").isin([float(i) for i in UNKNOWN_ZONE_IDS])).alias("pu_unknown"),
                rows_where(F.col("pu").isNotNull() & F.col("pu_listed").isNull()).alias("pu_unlisted"),
                rows_where(F.col("do").isNotNull() & F.col("do_listed").isNull()).alias("do_unlisted"),
                rows_where(frac).alias("fractional_ids"),
            ).select(F.lit(fleet).alias("fleet"), "*")
        )
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df)
    return out


def active_trips_per_hour(
    spark: SparkSession, data_dir: str, year: int = 2023, month: int = 5, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Trips starting, and trips in progress, in every clock hour of one month, per fleet.

    A trip is in progress in every hour its interval [pickup, drop-off) overlaps. Trips are
    first collapsed to (fleet, first hour, last hour) spans with a count, clipped to the
    month, and only the spans are expanded hour by hour, so a long trip costs at most the
    month's hours and identical spans are expanded once."""
    first = dt.datetime(year, month, 1)
    nxt = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    last = nxt - dt.timedelta(hours=1)
    lo, hi = ntz_literal(first), ntz_literal(last)
    trips = valid_trips(spark, data_dir, FLEETS, period)
    span_last = hour_start(F.col("dropoff_ts") - F.expr("INTERVAL 1 MICROSECOND"))
    # One aggregate of hour spans feeds both counts; it is checkpointed (it is small: one row
    # per distinct span), so the feeds are scanned and deduplicated once.
    work_root(spark)
    spans = (
        trips.select("fleet", hour_start("pickup_ts").alias("h0"), span_last.alias("h1"))
        .select("fleet", "h0", F.greatest("h0", lo).alias("s"), F.least("h1", hi).alias("e"))
        .groupBy("fleet", "h0", "s", "e")
        .agg(_count().alias("n"))
        .checkpoint()
    )
    active = (
        spans.where(F.col("s") <= F.col("e"))
        .select("fleet", "n", F.explode(F.sequence("s", "e", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
        .groupBy("fleet", "hour_start")
        .agg(F.sum("n").alias("active_trips"))
    )
    starting = (
        spans.where((F.col("h0") >= lo) & (F.col("h0") <= hi))
        .groupBy("fleet", F.col("h0").alias("hour_start"))
        .agg(F.sum("n").alias("starting_trips"))
    )
    spine = fleet_frame(spark, FLEETS).select(
        "fleet", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    out = spine.join(starting, ["fleet", "hour_start"], "left").join(active, ["fleet", "hour_start"], "left")
    return out.select(
        "fleet",
        "hour_start",
        F.coalesce("starting_trips", F.lit(0)).cast("bigint").alias("starting_trips"),
        F.coalesce("active_trips", F.lit(0)).cast("bigint").alias("active_trips"),
    )
