"""What fleets charge on the same routes, and how many of their trips could have shared a ride."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.plans.trips import optional, valid_feed, valid_trips, zone_id
from tripmart.sources.feeds import DEFAULT_PERIOD, Period, zone_columns

ROUTE = ["pu_location_id", "do_location_id"]


def route_fares(valid: DataFrame, distance: str, fare: str, prefix: str) -> DataFrame:
    """Trips and exact median fare per mile of every route, over trips with a distance and fare above 0.

    Trips are counted per value first, so a busy route reaches the median as few rows."""
    pickup, dropoff = zone_columns(valid)
    trips = valid.select(
        zone_id(valid, pickup).alias(ROUTE[0]),
        zone_id(valid, dropoff).alias(ROUTE[1]),
        optional(valid, distance, "double").alias("distance"),
        optional(valid, fare, "double").alias("fare"),
    )
    paid = trips.where("distance > 0 AND fare > 0 AND NOT isnan(distance) AND NOT isnan(fare)")
    values = paid.groupBy(*ROUTE, (F.col("fare") / F.col("distance")).alias("per_mile")).agg(F.count("*").alias("n"))
    return values.groupBy(*ROUTE).agg(
        F.sum("n").alias(f"{prefix}_trips"), F.percentile("per_mile", 0.5, F.col("n")).alias(f"{prefix}_fare_per_mile")
    )


def route_fare_comparison(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Fare per mile without tip of yellow taxis and app-hailed rides, for every route both serve."""
    yellow = route_fares(valid_feed(spark, data_dir, "yellow", period), "trip_distance", "fare_amount", "yellow")
    app = route_fares(valid_feed(spark, data_dir, "fhvhv", period), "trip_miles", "base_passenger_fare", "app")
    difference = 100 * (F.col("app_fare_per_mile") - F.col("yellow_fare_per_mile")) / F.col("yellow_fare_per_mile")
    return yellow.join(app, ROUTE).select(
        *ROUTE, "yellow_trips", "app_trips", "yellow_fare_per_mile", "app_fare_per_mile", difference.alias("app_difference_pct")
    )


def pooled_rides(trips: DataFrame, minutes: int = 5) -> DataFrame:
    """``trips`` and the most ``shared_rides`` of two per route, from ``pickup_ts`` and the two zone ids.

    Two trips can share when their pickups are at most ``minutes`` apart. Where a route has no pickup
    for longer than that, its time line falls apart; within a stretch every trip can share with
    the next, so n trips make n / 2 rides, rounded down. Trips are counted per pickup time and
    stretches built per day, then those at the ends of days are joined. So no task holds more of a
    busy route than the pickup times of a day, or the ends of all days."""
    apart = F.expr(f"INTERVAL '{minutes}' MINUTE")
    times = trips.groupBy(*ROUTE, F.to_date("pickup_ts").alias("day"), "pickup_ts").agg(F.count("*").alias("n"))
    day = Window.partitionBy(*ROUTE, "day").orderBy("pickup_ts")
    opens = F.coalesce(F.col("pickup_ts") - F.lag("pickup_ts").over(day) > apart, F.lit(False)).cast("int")
    stretches = times.withColumn("opens", opens).withColumn("stretch", F.sum("opens").over(day))
    stretches = stretches.groupBy(*ROUTE, "day", "stretch").agg(
        F.min("pickup_ts").alias("first"), F.max("pickup_ts").alias("last"), F.sum("n").alias("n")
    )
    # Only the first and the last stretch of a day may go on in another day.
    at_end = (F.col("stretch") == 0) | (F.col("stretch") == F.max("stretch").over(Window.partitionBy(*ROUTE, "day")))
    stretches = stretches.withColumn("at_end", at_end)
    route = Window.partitionBy(*ROUTE).orderBy("first")
    ends = stretches.where("at_end").withColumn("opens", F.coalesce(F.col("first") - F.lag("last").over(route) > apart, F.lit(False)).cast("int"))
    ends = ends.withColumn("joined", F.sum("opens").over(route)).groupBy(*ROUTE, "joined").agg(F.sum("n").alias("n"))
    whole = stretches.where("NOT at_end").select(*ROUTE, "n").unionByName(ends.select(*ROUTE, "n"))
    return whole.groupBy(*ROUTE).agg(F.sum("n").alias("trips"), F.sum(F.floor(F.col("n") / 2)).alias("shared_rides"))


def ride_pooling_potential(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Trips of every route that a shared ride with another passenger of the next five minutes would have saved."""
    rides = pooled_rides(valid_trips(spark, data_dir, ("yellow", "green", "fhvhv"), period))
    return rides.withColumn("saved_share", F.col("shared_rides") / F.col("trips"))
