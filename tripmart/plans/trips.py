"""Valid trips of every landed file, in each feed's own columns.

A valid trip passes the four quality rules on its fleet's own pickup and drop-off columns.
Rows that agree on every column but ``source_file`` are one trip, however many files
delivered it. Deduplication happens on the raw row (all columns, so no two different trips
collapse) and is the one wide shuffle; rules are applied before it so rejected rows never
cross the network. Later steps project only the columns they need.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tripmart.functions.calendar import whole_id
from tripmart.operators.quality import deduplicate, is_valid
from tripmart.sources.feeds import (
    DEFAULT_PERIOD,
    FLEETS,
    SOURCE_FILE,
    Period,
    find_column,
    read_feed,
    time_columns,
    zone_columns,
)


def optional(df: DataFrame, name: str, dtype: str) -> Column:
    """A column by stored name (ignoring case) cast to ``dtype``, or a typed NULL when absent."""
    found = find_column(df.columns, (name,))
    if found is None:
        return F.lit(None).cast(dtype)
    return F.col(found).try_cast(dtype)


def zone_id(df: DataFrame, name: str | None) -> Column:
    """A zone id as BIGINT; floating ids count only when they are whole numbers."""
    if name is None:
        return F.lit(None).cast("bigint")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        return whole_id(F.col(name))
    return F.col(name).try_cast("bigint")


class PreparedTrips(str):
    """A feed folder whose valid trips have been written once by ``prepare_valid_layer``.

    It is the feed folder's path (so it can be passed wherever a ``data_dir`` is taken) and
    also names the prepared layer; queries then read each fleet's valid trips from the layer
    instead of deduplicating the raw feed again, and month filters prune its partitions."""

    valid_dir: str
    period: Period

    def __new__(cls, data_dir: str, valid_dir: str, period: Period = DEFAULT_PERIOD) -> "PreparedTrips":
        obj = super().__new__(cls, str(data_dir))
        obj.valid_dir = valid_dir.rstrip("/")
        obj.period = period
        return obj


def prepare_valid_layer(
    spark: SparkSession, data_dir: str, out_dir: str, fleets: tuple[str, ...] = FLEETS, period: Period = DEFAULT_PERIOD
) -> PreparedTrips:
    """Write each fleet's valid trips once, partitioned by pickup month, and return a handle
    that the analytics accept in place of ``data_dir``."""
    for fleet in fleets:
        valid_feed(spark, str(data_dir), fleet, period).write.mode("overwrite").partitionBy("pickup_month").parquet(
            f"{out_dir.rstrip('/')}/{fleet}"
        )
    return PreparedTrips(str(data_dir), out_dir, period)


def valid_feed(
    spark: SparkSession,
    data_dir: str,
    fleet: str,
    period: Period = DEFAULT_PERIOD,
    normalise: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Distinct valid trips of one feed over all its files, with every source column but
    ``source_file``, plus ``fleet``, ``pickup_ts``, ``dropoff_ts`` and ``pickup_month``.
    ``normalise`` rewrites raw values before trips are compared.

    With a ``PreparedTrips`` folder (same period, no ``normalise``), the prepared layer is
    read instead."""
    if isinstance(data_dir, PreparedTrips) and normalise is None and data_dir.period == period:
        layer = spark.read.parquet(f"{data_dir.valid_dir}/{fleet}")
        raw_cols = [c for c in read_feed(spark, data_dir, fleet).columns if c != SOURCE_FILE]
        return layer.select(*raw_cols, "fleet", "pickup_ts", "dropoff_ts", F.col("pickup_month").cast("int"))
    raw = read_feed(spark, data_dir, fleet)
    pu, do = time_columns(raw, fleet)
    body = raw.drop(SOURCE_FILE)
    if normalise is not None:
        body = normalise(body)
    pickup = F.col(pu).try_cast("timestamp_ntz")
    dropoff = F.col(do).try_cast("timestamp_ntz")
    body = deduplicate(body.where(is_valid(pickup, dropoff, period)))
    return body.withColumns(
        {
            "fleet": F.lit(fleet),
            "pickup_ts": pickup,
            "dropoff_ts": dropoff,
            "pickup_month": F.month(pickup),
        }
    )


ENDPOINT_COLUMNS = ("fleet", "pickup_ts", "dropoff_ts", "pickup_month", "pu_location_id", "do_location_id")


def endpoints(valid: DataFrame) -> DataFrame:
    """The columns every fleet shares: times, month and the two zone ids."""
    pu_name, do_name = zone_columns(valid)
    return valid.select(
        "fleet",
        "pickup_ts",
        "dropoff_ts",
        "pickup_month",
        zone_id(valid, pu_name).alias("pu_location_id"),
        zone_id(valid, do_name).alias("do_location_id"),
    )


def valid_trips(
    spark: SparkSession, data_dir: str, fleets: tuple[str, ...] = FLEETS, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Valid trips of the given fleets stacked on their shared columns."""
    frames = [endpoints(valid_feed(spark, data_dir, fleet, period)) for fleet in fleets]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def with_measures(valid: DataFrame) -> DataFrame:
    """Shared columns plus the meter measures (NULL where a feed has none)."""
    pu_name, do_name = zone_columns(valid)
    return valid.select(
        "fleet",
        "pickup_ts",
        "dropoff_ts",
        "pickup_month",
        zone_id(valid, pu_name).alias("pu_location_id"),
        zone_id(valid, do_name).alias("do_location_id"),
        optional(valid, "VendorID", "bigint").alias("vendor_id"),
        optional(valid, "passenger_count", "double").alias("passenger_count"),
        optional(valid, "trip_distance", "double").alias("trip_distance"),
        optional(valid, "fare_amount", "double").alias("fare_amount"),
        optional(valid, "total_amount", "double").alias("total_amount"),
    )
